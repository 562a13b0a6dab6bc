"""Small ARC files of both versions, made up for the test, converted and read back."""

from __future__ import annotations

import gzip
import io
from hashlib import sha256

from aerolith.llm import web_archive as wa

LONG = b"<p>" + b"x\r\n\r\n" * 40


def arc(version, records):
    names = "URL IP-address Archive-date Content-type Archive-length"
    extra = ""
    if version == 2:
        names = names.replace("Archive-length", "Result-code Checksum Location Offset Filename Archive-length")
        extra = " 200 - - 0 x.arc"
    block = f"{version} 0 Test\n{names}\n".encode()
    out = f"filedesc://x.arc 0.0.0.0 20200101000000 text/plain{extra} {len(block)}\n".encode() + block + b"\n"
    for url, body in records:
        out += f"{url} 192.0.2.7 20200102030405 text/html{extra} {len(body)}\n".encode() + body + b"\n"
    return out


def read(data):
    return list(wa.read_arc(io.BufferedReader(io.BytesIO(data))))


def http(n, payload):
    return f"HTTP/1.0 200 OK\r\nN: {n}\r\n\r\n".encode() + payload


def test_both_versions_convert_and_repeats_become_revisits(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/a.arc").write_bytes(arc(1, [("http://a/ b", http(5, LONG)), ("http://a/1", http(2, b"short")),
                                                  ("dns:a", b"192.0.2.7")]))
    (tmp_path / "arc/b.arc.gz").write_bytes(gzip.compress(arc(2, [("http://b", http(3, LONG)), ("http://c", http(4, b"short")),
                                                                  ("http://d", http(9, b"")), ("http://e", http(7, LONG))])))
    (tmp_path / "arc/empty.arc").write_bytes(b"")
    order = wa.F.regexp_extract("http_header", r"N: (\d+)", 1).cast("int")
    wa.arc_to_warc(spark, f"file://{tmp_path}/arc", f"file://{tmp_path}/warc", order)
    rows = {r["url"]: r for r in wa.warc_records(spark, f"file://{tmp_path}/warc").collect()}
    assert {u: r["record_type"] for u, r in rows.items()} == {
        "http://a/ b": "revisit", "http://a/1": "response", "dns:a": "resource", "http://b": "response",
        "http://c": "response", "http://d": "response", "http://e": "revisit"}
    assert {rows[u]["refers_to"] for u in ("http://a/ b", "http://e")} == {rows["http://b"]["record_id"]}
    assert rows["http://b"]["payload_bytes"] == len(LONG) and rows["http://d"]["payload_bytes"] == 0
    assert rows["http://e"]["payload_digest"] == rows["http://b"]["payload_digest"] == sha256(LONG).hexdigest()
    assert rows["http://c"]["date"] == "2020-01-02T03:04:05Z" and rows["dns:a"]["payload_bytes"] == 9


def test_reading_stops_at_declared_lengths():
    records = read(arc(1, [("u", b"GET\n1 2 3 4 5\n"), ("v", b"")]))
    assert [(r.fields["url"], r.block) for r in records] == [("u", b"GET\n1 2 3 4 5\n"), ("v", b"")]


def test_damaged_records_are_skipped_and_the_next_ones_found():
    # Each archive is deliberately damaged in one place.
    good = arc(1, [("http://a", b"first"), ("http://b", b"second\nline"), ("http://c", b"third")])
    found = lambda data: [r.size if isinstance(r, wa.ArcDamage) else r.fields["url"][-1] for r in read(data)]
    line = b"http://b 192.0.2.7 20200102030405 text/html 11\n"
    assert found(good) == ["a", "b", "c"]
    for broken in (b"http://b\n", b"\xff\x00\n", line.replace(b"11", b"-1"), line.replace(b"11", b"x"),
                   line.replace(b"20200102030405", b"yesterday"), line.replace(b" text/html", b"")):
        assert found(good.replace(line, broken)) == ["a", len(broken) + len(b"second\nline\n"), "c"]
    long = line.replace(b"11", b"99999")
    assert found(good.replace(line, long)) == ["a", len(long) + len(b"second\nline\n"), "c"]
    assert found(good.replace(line, line.replace(b"11", b"6"))) == ["a", "b", len(b"line\n"), "c"]
    assert found(good[:-3])[:2] == ["a", "b"] and isinstance(read(good[:-3])[2], wa.ArcDamage)
    assert [type(r) for r in read(b"no archive\n" + good)] == [wa.ArcDamage]
    assert [type(r) for r in read(good[:30])] == [wa.ArcDamage]


def test_a_damaged_archive_is_converted_and_reported(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    data = arc(1, [("http://a", http(1, LONG)), ("http://b", http(2, LONG)), ("http://c", http(3, LONG))])
    # The second record's header line is deliberately damaged.
    (tmp_path / "arc/a.arc").write_bytes(data.replace(b"http://b 192.0.2.7 20200102030405", b"http://b"))
    (tmp_path / "arc/b.arc").write_bytes(arc(2, [("http://d", http(4, b"whole"))]))
    skipped = wa.arc_to_warc(spark, f"file://{tmp_path}/arc", f"file://{tmp_path}/warc").collect()
    assert [(r["file"][-5:], r["before_record"]) for r in skipped] == [("a.arc", 1)] and skipped[0]["skipped_bytes"] > len(LONG)
    rows = {r["url"]: r["record_type"] for r in wa.warc_records(spark, f"file://{tmp_path}/warc").collect()}
    assert rows == {"http://a": "response", "http://c": "revisit", "http://d": "response"}
