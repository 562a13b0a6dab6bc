"""aerolith: passenger-travel analytics on Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
built-ins, so it composes with ``df.transform`` and runs unchanged from a laptop
to a cluster.  Jobs that load tables and write reports live in ``aerolith.plans``.
"""

__version__ = "0.1.0"
