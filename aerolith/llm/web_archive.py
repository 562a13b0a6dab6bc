"""Conversion of legacy ARC web archives to WARC, and reading WARC back.

An ARC file starts with a version block whose last line names the fields of
every later header line: five in version 1, ten in version 2.  Each record is
such a line and as many bytes as it declares, so a file is read front to back
as a stream and records never have to fit in memory together.

The conversion reads the files twice.  The first time only digests leave the
tasks, to find equal payloads anywhere in the archive; the second time each file
is rewritten knowing which of its records repeat one that stays.  Payloads are
never shuffled.

Bytes that belong to no readable record are skipped up to the next header line
and reported.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.files import list_files, open_stream
from aerolith.llm.storage import stored

#: Payloads shorter than this are kept even if they repeat.
LEAST_REVISIT_BYTES = 100

_END = b"\r\n\r\n"
_BATCH_BYTES = 8 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class ArcRecord:
    """One record of an ARC file: its header fields by name, and its bytes."""

    number: int
    fields: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[bytes, bytes]:
        """The HTTP header with its empty line, and the payload."""
        if not self.block.startswith(b"HTTP/"):
            return b"", self.block
        head, gap, payload = self.block.partition(_END)
        return head + gap, payload


@dataclass
class ArcDamage:
    """Bytes of an ARC file that belong to no readable record, and the number of
    the record that they stand before."""

    number: int
    size: int


_NEEDED = {"url", "ip-address", "archive-date", "content-type", "archive-length"}


def _field_names(stream: BinaryIO) -> list[str] | None:
    """The names of the header fields by the file's version block, or None if it is damaged."""
    length = stream.readline().split()[-1:]
    if not length or not length[0].isdigit():
        return None
    version = stream.read(int(length[0])).decode("utf-8", "replace").splitlines()
    names = version[1].lower().split() if len(version) > 1 else []
    return names if _NEEDED <= set(names) else None


def _header(line: bytes, names: list[str]) -> dict[str, str] | None:
    """The fields of a header line, or None if the line is none.

    URLs may hold spaces: the other fields are counted from the end of the line.
    """
    values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
    fields = dict(zip(names, values))
    known = len(values) == len(names) and re.fullmatch("[0-9]{8,14}", fields["archive-date"])
    return fields if known and re.fullmatch("[0-9]+", fields["archive-length"]) else None


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | ArcDamage]:
    """The records of an ARC file after its version block, and what is damaged.

    A header line is damaged if a field is missing, or its date or length is no
    number; a record, if the file ends before it does.  Reading goes on at the next
    line that is a header, inside the damaged record too.  A length that is too
    small leaves a cut record, and the rest of it is reported.  Without a readable
    version block nothing says what the lines mean, so the whole file is damage.
    """
    if not stream.peek(1):
        return
    names = _field_names(stream)
    number = lost = 0
    while line := stream.readline():
        fields = _header(line, names) if names else None
        if fields is None:
            lost += len(line) if lost or line.strip() else 0
            continue
        block = stream.read(int(fields["archive-length"]))
        if len(block) < int(fields["archive-length"]):
            lost += len(line)
            stream = io.BytesIO(block)
            continue
        if lost:
            yield ArcDamage(number, lost)
            lost = 0
        yield ArcRecord(number, fields, block)
        number += 1
    if lost or not names:
        yield ArcDamage(number, lost)


def record_id(file: str, number: int) -> str:
    """The same identifier for the same place in the same file, however often it is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{number}')}>"


def _warc(kind: str, fields: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + _END + block


def convert_record(file: str, record: ArcRecord, refers_to: str | None) -> bytes:
    """A WARC response for an ARC record, or a revisit if ``refers_to`` is given."""
    head, payload = record.http_parts()
    date = record.fields["archive-date"].ljust(14, "0")
    fields = {
        "WARC-Record-ID": record_id(file, record.number),
        "WARC-Target-URI": record.fields["url"],
        "WARC-Date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        "WARC-IP-Address": record.fields["ip-address"],
        "WARC-Payload-Digest": f"sha256:{sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response" if head else record.fields["content-type"],
    }
    if refers_to:
        return _warc("revisit", fields | {"WARC-Refers-To": refers_to, "WARC-Profile": _PROFILE}, head)
    return _warc("response" if head else "resource", fields, head + payload)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            rows = []
            for record in read_arc(open_stream(path)):
                if isinstance(record, ArcDamage):
                    rows.append((path, record.number, None, None, record.size))
                    continue
                head, payload = record.http_parts()
                rows.append((path, record.number, head.decode("latin-1"), sha256(payload).digest(), len(payload)))
            types = (pa.string(), pa.int64(), pa.string(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, types)],
                                             names=["file", "number", "http_header", "digest", "size"])


def _convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, repeats in zip(*(c.to_pylist() for c in batch.columns)):
            first = {r["number"]: record_id(r["file"], r["first"]) for r in repeats or []}
            out, size = [], 0
            for record in read_arc(open_stream(path)):
                if isinstance(record, ArcDamage):
                    continue
                out.append(convert_record(path, record, first.get(record.number)))
                size += len(out[-1])
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])


def arc_to_warc(spark: SparkSession, arc_folder: str, warc_folder: str, order: Column | None = None) -> DataFrame:
    """Convert every ARC file in a folder to gzipped WARC files in a new folder.

    Of records with equal payloads of ``LEAST_REVISIT_BYTES`` bytes or more, the
    first becomes a response and the others revisits of it.  First is the one
    with the smallest ``order``, a column over ``http_header`` (text), then by
    file and place.  Archives without records give an empty folder.

    Returns what was skipped as damaged: ``file, before_record, skipped_bytes``.
    """
    files = list_files(spark, arc_folder).select("path")
    n = max(files.count(), 1)
    found = stored(files.repartition(n, "path").mapInArrow(
        _digests, "file string, number long, http_header string, digest binary, size long"), "payload-digests")
    place = F.struct((order if order is not None else F.lit(0)).alias("order"), "file", "number")
    sized = found.where(F.col("digest").isNotNull() & (F.col("size") >= LEAST_REVISIT_BYTES)).select("digest", place.alias("place"))
    firsts = sized.groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = stored(firsts.where("n > 1").select("digest", "first"), "first-payloads")
    repeats = sized.join(firsts, "digest").where("place != first").groupBy(F.col("place.file").alias("path")).agg(
        F.collect_list(F.struct("place.number", "first.file", F.col("first.number").alias("first"))).alias("repeats"))
    records = files.join(repeats, "path", "left").repartition(n, "path").mapInArrow(_convert, "record binary")
    # A WARC record ends with two empty lines, which Spark's text writer adds.
    records.selectExpr("cast(record as string) as value").write.options(
        lineSep=_END.decode(), compression="gzip", **{"zlib.compress.level": "BEST_SPEED"}).text(warc_folder)
    return found.where(F.col("digest").isNull()).select(
        "file", F.col("number").alias("before_record"), F.col("size").alias("skipped_bytes"))


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields in lower case and block of each record of a WARC file."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            rows = []
            for fields, block in read_warc(open_stream(path)):
                head, gap, payload = block.partition(_END) if block.startswith(b"HTTP/") else (b"", b"", block)
                revisit = fields["warc-type"] == "revisit"
                digest = fields["warc-payload-digest"].removeprefix("sha256:") if revisit else sha256(payload).hexdigest()
                rows.append((fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"], fields["warc-date"],
                             head.decode("latin-1"), None if revisit else len(payload), digest, fields.get("warc-refers-to")))
            types = (*[pa.string()] * 5, pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 8, types)],
                names=["record_id", "record_type", "url", "date", "http_header", "payload_bytes", "payload_digest", "refers_to"])


def warc_records(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, record_type, url, date, http_header, payload_bytes,
    payload_digest, refers_to`` of every record in a folder of WARC files.

    Lengths and digests are those of the payloads as read; a revisit holds no
    payload, so it has the digest that it states and a null length.
    """
    files = list_files(spark, folder).select("path")
    return files.repartition(max(files.count(), 1), "path").mapInArrow(
        _read, "record_id string, record_type string, url string, date string, http_header string, "
               "payload_bytes long, payload_digest string, refers_to string")
