"""Web archives (WARC 1.1): pages become transactions of records, and archives captures again.

A page is written as three records: the request, the response with the page as its payload,
and metadata. Pages with equal payloads are stored once: the one with the largest id is the
response and the others revisit it. Records of a transaction name each other as concurrent;
``assemble`` joins them through these identifiers, whichever side names the other and in
whatever files they lie, and emits one nested row per capture.

Spark writes the archives as text whose line separator is the end of a record, so any shared
file system will do, and reads them back file by file. Null and empty pages have an empty
payload, a null address is left out, and control characters in an address are percent-encoded.
Rows that repeat a page exactly give the same record and come back as one capture; rows that
share an id but differ stay apart. No pages give no archives. Columns other than the three
named are not read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefeatures.llm.corpus import attach, read_table
from sitefeatures.session import ensure_checkpoint_dir

END = "\r\n\r\n"
FILE_BYTES = 32_000_000      # payload bytes a file holds on average
CAPTURES = ("response", "revisit", "resource")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, kind string, target_uri string, date string, concurrent_to array<string>, "
          "refers_to string, payload_digest string, payload_bytes long, payload binary")


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 of a text's SHA-1, as payload digests are written."""
    digest = F.sha1(text)
    fives = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, capture: Column) -> Column:
    digits = F.md5(F.concat(F.lit(kind), capture))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def _record(fields: dict[str, Column | str], block: Column) -> Column:
    """One record without its end; fields that are null are left out."""
    length = F.octet_length(block).cast("string")
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value)
             for name, value in [*fields.items(), ("Content-Length", length)]]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END), block)


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``(capture, refers_to)`` of the pages that repeat the payload of another one.

    ``capture`` names a page, ``refers_to`` the one with the largest id among its equals.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    light = pages.select("page_id", "capture", "digest", "size").filter(F.col("size") >= min_bytes).checkpoint()
    last = (light.groupBy("digest", "size").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n"),
                                                F.max_by("capture", F.struct("page_id", "capture")).alias("refers_to"))
            .filter("n > 1").drop("n"))
    return (attach(light, last, ["digest", "size"])
            .filter("refers_to IS NOT NULL AND NOT page_id <=> last").select("capture", "refers_to").distinct())


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0, compression: str = "gzip") -> None:
    """Write ``(page_id, url, html)`` as WARC files into a folder that does not exist yet.

    Payloads of at least ``min_bytes`` that occur several times are stored once. Files are
    compressed as a whole; ``none`` leaves them plain, for tools that jump to single records.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), url.alias("url"), html.alias("html"),
                         base32_sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("size"))
    name = F.concat_ws("|", "digest", F.coalesce(F.col("page_id").cast("string"), F.lit("none")), "url")
    pages = pages.withColumn("capture", _record_id("response", name))
    repeats = with_originals(pages, min_bytes)
    size = pages.agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).first()
    per_file = max(1, int(FILE_BYTES * size["rows"] / (size["bytes"] or 1)))

    again = F.col("refers_to").isNotNull()
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    common = {"WARC-Date": F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC-Target-URI": F.col("url")}
    host, path = F.regexp_extract("url", "//([^/?#]*)", 1), F.regexp_extract("url", "//[^/?#]*([^#]*)", 1)
    request = _record({"WARC-Type": "request", "WARC-Record-ID": _record_id("request", F.col("capture")), **common,
                       "WARC-Concurrent-To": F.col("capture"), "Content-Type": "application/http; msgtype=request"},
                      F.concat(F.lit("GET "), F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)),
                               F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(END)))
    request = F.when(F.col("url").isNotNull(), request)
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END))
    response = _record({"WARC-Type": F.when(again, "revisit").otherwise("response"), "WARC-Record-ID": F.col("capture"),
                        **common, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
                        "WARC-Refers-To": F.col("refers_to"), "WARC-Profile": F.when(again, PROFILE),
                        "Content-Type": "application/http; msgtype=response"},
                       F.concat(head, F.when(again, "").otherwise(F.col("html"))))
    metadata = _record({"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", F.col("capture")), **common,
                        "WARC-Concurrent-To": F.col("capture"), "Content-Type": "application/warc-fields"},
                       F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))))
    transaction = F.concat_ws(END, request, response, metadata)
    (pages.join(repeats, "capture", "left").select(transaction.alias("value"))
     .write.option("lineSep", END).option("maxRecordsPerFile", per_file).text(folder, compression=compression))


def read_records(data: bytes) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Named fields (in lower case) and block of every record in an archive file, compressed or not."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        stop = data.index(END.encode(), at)
        fields: dict[str, list[str]] = {}
        for line in data[at:stop].decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields.setdefault(name.strip().lower(), []).append(value.strip())
        start = stop + len(END)
        at = start + int(fields["content-length"][0])
        yield fields, data[start:at]
        at += len(END)


def _row(fields: dict[str, list[str]], block: bytes, payloads: bool) -> tuple:
    def one(name: str) -> str | None:
        return fields.get(name, [None])[0]

    kind = one("warc-type")
    payload = block.partition(END.encode())[2] if (one("content-type") or "").startswith("application/http") else block
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if kind == "revisit":
        digest = (one("warc-payload-digest") or "").rpartition(":")[2] or None
    return (one("warc-record-id"), kind, one("warc-target-uri"), one("warc-date"), fields.get("warc-concurrent-to", []),
            one("warc-refers-to"), digest, len(payload), payload if payloads or kind not in CAPTURES else None)


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of a folder of WARC files; without ``payloads``, pages are only measured and hashed."""
    names = [part.split()[0] for part in RECORD.split(", ")]

    def run(batches):
        for batch in batches:
            for data in batch.column(0):
                rows, size = [], 0
                for fields, block in read_records(data.as_py()):
                    rows.append(_row(fields, block, payloads))
                    size += len(rows[-1][-1] or b"") + 500
                    if size > FILE_BYTES // 4:
                        yield _batch(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORD)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.list_(pa.string()), pa.string(), pa.string(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``(capture_id, response, requests, metadata)``.

    A record belongs to the capture that it names or that names it, directly or through one
    record between them, as when metadata names the request. Records without a capture get a
    row of their own with a null response.
    """
    fields = F.struct(*[F.col(c) for c in records.columns])
    captures = (records.filter(F.col("kind").isin(*CAPTURES)).dropDuplicates(["record_id"])
                .select(F.col("record_id").alias("capture_id"), fields.alias("response")))
    others = records.filter(~F.col("kind").isin(*CAPTURES, "warcinfo"))
    named = records.select("record_id", F.explode("concurrent_to").alias("other"))
    links = named.union(named.select("other", "record_id"))
    ids = captures.select("capture_id")
    direct = links.join(ids, links.other == ids.capture_id).select("record_id", "capture_id")
    further = (links.join(direct.withColumnRenamed("record_id", "other"), "other").select("record_id", "capture_id"))
    members = (direct.withColumn("steps", F.lit(1)).union(further.withColumn("steps", F.lit(2)))
               .groupBy("record_id").agg(F.min(F.struct("steps", "capture_id")).capture_id.alias("capture_id")))
    parts = (others.dropDuplicates(["record_id"]).join(members, "record_id", "left")
             .select(F.coalesce("capture_id", "record_id").alias("capture_id"), "kind", fields.alias("record")))
    gather = lambda kind: F.collect_list(F.when(F.col("kind") == kind, F.col("record"))).alias
    parts = parts.groupBy("capture_id").agg(gather("request")("requests"), gather("metadata")("metadata"))
    return captures.join(parts, "capture_id", "full")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC files, read them back, and describe each capture's payload."""
    archive = f"{ensure_checkpoint_dir(spark).rstrip('/')}/outputs/web_archive/{uuid.uuid4()}"
    write_archive(read_table(spark, folder, "pages"), archive)
    page = F.regexp_extract(F.col("metadata")[0].payload.cast("string"), "page-id: (-?[0-9]+)", 1)
    # The join nests whole records, so fields that the report leaves out go first.
    records = read_archive(spark, archive, payloads=False).drop("target_uri", "date").checkpoint()
    captures = assemble(records).select(
        F.nullif(page, F.lit("")).cast("long").alias("page_id"), "capture_id", "response.kind",
        "response.refers_to", "response.payload_bytes", "response.payload_digest").checkpoint()
    originals = captures.filter("kind != 'revisit'").select(
        F.col("capture_id").alias("refers_to"), F.col("page_id").alias("original"), F.col("payload_bytes").alias("stored"))
    return attach(captures, originals, ["refers_to"]).select(
        "page_id", F.coalesce("stored", "payload_bytes").alias("payload_bytes"), "payload_digest",
        F.col("kind").alias("record_type"), F.col("original").alias("refers_to"))
