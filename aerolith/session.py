"""Session helpers: a tuned local session for tests and a shared work folder.

Jobs never hard-code where intermediate or output files go.  They ask the
session for its checkpoint folder (``spark.checkpoint.dir``), which on a
cluster names storage every executor can reach, and keep their files below it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library benefits from: adaptive execution
# re-plans joins and shuffles at run time, splits skewed join partitions and
# merges tiny ones; the UI stays off because batch jobs have no one watching.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    app_name: str = "aerolith",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a local session configured like a small cluster."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``.  Only a local-mode session without one gets a fresh
    private folder, because on a cluster a machine-local path would be wrong.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="aerolith-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared checkpoint folder.

    Nothing is created here; writers create it.  Each call gets its own
    folder, so concurrent or repeated runs never touch each other's files.
    """
    return f"{checkpoint_root(spark)}/work/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a folder of its own and read back.

    Steps that use a result several times, or build on it in a loop, neither
    compute it again nor carry its history, and a lost executor costs one step.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
