"""Legacy web archives: ARC files read, converted to WARC records, written and read back.

An ARC file opens with a version block that names the fields of its record headers:
version 1 has five, version 2 has ten.  Each header line ends with the declared length
of the record, which alone says where the next one begins.  The converter derives what
WARC asks for and ARC lacks: record identifiers, ISO timestamps, record types and
digests.  Of records with equal payloads, the first in a given order is kept whole and
the others become revisits of it.

Records are written as text files with a record per "line" (the line separator is the
blank lines that end a WARC record), so Spark commits them like any other table and
any file system works.

Defined results: an archive that is null or empty has no records; a record cut short at
the end of its file raises an error; empty payloads stay; records without HTTP headers
are of type ``resource``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Equal payloads below this many bytes are kept whole: a revisit would not be smaller.
LEAST_REVISIT_BYTES = 100

_END = "\r\n\r\n"

_ARC = pa.schema([("archive", pa.string()), ("at", pa.int64()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()),
                  ("mime", pa.string()), ("head", pa.binary()), ("payload", pa.binary())])
_WARC = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("date", pa.string()),
                   ("refers_to", pa.string()), ("digest", pa.string()), ("head", pa.binary()), ("payload", pa.binary())])


def _unpacked(content: bytes) -> bytes:
    """The content of a plain or gzip file (also one of several gzip members)."""
    if content[:2] != b"\x1f\x8b":
        return content
    out = []
    while content:
        member = zlib.decompressobj(31)
        out.append(member.decompress(content))
        content = member.unused_data
    return b"".join(out)


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with their blank line, and the payload; no headers if it isn't HTTP."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, payload


def parse_arc(content: bytes) -> Iterator[dict]:
    """The records of an ARC file of version 1 or 2, without the file's own description."""
    content = _unpacked(content)
    at, names = 0, None
    while at < len(content):
        if content[at] == 10:  # the line break between records
            at += 1
            continue
        end = content.index(b"\n", at)
        fields = content[at:end].decode("utf-8", "replace").rstrip("\r").split(" ")
        begin, stop = end + 1, end + 1 + int(fields[-1])
        if stop > len(content):
            raise ValueError(f"the record at byte {at} declares {fields[-1]} bytes, but the file ends before")
        block = content[begin:stop]
        if names is None:
            version, described = block.decode("utf-8", "replace").splitlines()[:2]
            names = described.split(" ")
            if version.split(" ")[0] not in ("1", "2") or len(names) != (5 if version[0] == "1" else 10):
                raise ValueError(f"unknown ARC version block: {version!r}, {described!r}")
        else:
            if len(fields) != len(names):
                raise ValueError(f"the record header at byte {at} has {len(fields)} fields, not {len(names)}")
            named = dict(zip(names, fields, strict=True))
            head, payload = _http_parts(block)
            yield {"at": at, "url": named["URL"], "ip": named["IP-address"], "date": named["Archive-date"],
                   "mime": named["Content-type"], "head": head, "payload": payload}
        at = stop


def read_arc(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Records of ARC files, one row each; ``files`` as the binaryFile reader gives them."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"], strict=True):
                rows = [{"archive": name.as_py()} | record for record in parse_arc(data.as_py() or b"")]
                yield pa.RecordBatch.from_pylist(rows, _ARC)

    return files.select(F.col(path).alias("path"), F.col(content).alias("content")).mapInArrow(
        parse, "archive string, at long, url string, ip string, date string, mime string, head binary, payload binary")


def to_warc(records: DataFrame, order: str) -> DataFrame:
    """Give ARC records the properties of WARC records, with revisits for repeated payloads.

    ``order`` names a column without ties; of equal payloads, the smallest is kept.
    """
    uuid = F.regexp_replace(F.md5(F.concat_ws("#", "archive", "at")), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    known = records.withColumns({
        "digest": F.sha2("payload", 256),
        "record_id": uuid,
        "date": F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z"),
    })
    large = F.length("payload") >= LEAST_REVISIT_BYTES
    firsts = (known.where(large).groupBy("digest").agg(F.min_by("record_id", order).alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    again = F.col("first").isNotNull() & large & (F.col("first") != F.col("record_id"))
    whole = F.when(F.length("head") > 0, "response").otherwise("resource")
    return known.join(firsts, "digest", "left").withColumns({
        "record_type": F.when(again, "revisit").otherwise(whole),
        "refers_to": F.when(again, F.col("first")),
    }).drop("first")


def write_warc(records: DataFrame, folder: str) -> None:
    """Write the records of ``to_warc`` as gzip WARC files in a new folder."""
    kept = F.when(F.col("record_type") == "revisit", F.col("head")).otherwise(F.concat("head", "payload"))
    fields = (
        ("WARC-Type", F.col("record_type")),
        ("WARC-Record-ID", F.col("record_id")),
        ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-IP-Address", F.col("ip")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(kept, 256))),
        ("WARC-Refers-To", F.col("refers_to")),
        ("WARC-Profile", F.when(F.col("record_type") == "revisit", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.when(F.length("head") > 0, "application/http; msgtype=response").otherwise(F.col("mime"))),
        ("Content-Length", F.length(kept).cast("string")),
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields))
    record = F.concat(F.concat(header, F.lit(_END)).cast("binary"), kept).cast("string")
    records.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(folder)


def parse_warc(content: bytes) -> Iterator[dict]:
    """The records of a WARC file, each as long as it declares."""
    content = _unpacked(content)
    at = 0
    while at < len(content):
        end = content.index(_END.encode(), at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        named = dict(line.split(": ", 1) for line in lines[1:])
        begin = end + len(_END)
        stop = begin + int(named["Content-Length"])
        if not lines[0].startswith("WARC/") or content[stop:stop + 4] != _END.encode():
            raise ValueError(f"no WARC record of the declared length at byte {at}")
        head, payload = _http_parts(content[begin:stop])
        yield {"record_id": named["WARC-Record-ID"], "record_type": named["WARC-Type"], "url": named.get("WARC-Target-URI"),
               "date": named["WARC-Date"], "refers_to": named.get("WARC-Refers-To"),
               "digest": named["WARC-Payload-Digest"].removeprefix("sha256:"), "head": head, "payload": payload}
        at = stop + len(_END)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all WARC files in a folder, one row each."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                yield pa.RecordBatch.from_pylist(list(parse_warc(data.as_py())), _WARC)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        parse, "record_id string, record_type string, url string, date string, refers_to string, digest string, head binary, payload binary")


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """WARC records with ``original``: these columns of the record that holds the payload.

    That is the record itself, unless it is a revisit; null if a revisit's original is missing.
    """
    originals = records.where("record_type != 'revisit'").select(F.col("record_id").alias("_holder"), F.struct(*columns).alias("original"))
    return records.withColumn("_holder", F.coalesce("refers_to", "record_id")).join(originals, "_holder", "left").drop("_holder")
