"""Write pages as WARC archives and read archives as a table of payload chunks.

Spark's text writer and reader do the input and output, so archives can lie in any store that
Spark reaches.  A payload above the chunk size becomes several records, the first one and its
continuations, as the WARC standard provides.  The reader therefore never holds more than a
chunk of a payload: it returns one row for each record identifier and chunk number, and a
running SHA-256 digest passes over a payload's chunks in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 16 * 1024
# Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100

_VERSION = "WARC/1.1\r\n"
_RECORD_END = "\r\n\r\n"


def _field(name: str, value: Column) -> Column:
    """A header line; null when the value is null, which leaves the line out."""
    return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))


def write_archive(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one WARC record for each row of (page_id, url, html) to gzip files below the new folder ``path``.

    Of equal payloads of 100 bytes or more, the one with the smallest page_id is stored as a response;
    the others become revisit records that refer to it and have no content.  A null html is an empty
    payload.  Rows that repeat a page_id are records of their own.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("bytes"),
        F.sha2(payload.cast("binary"), 256).alias("digest"),
    )
    firsts = (
        rows.where(F.col("bytes") >= MIN_REVISIT_BYTES)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    rows = rows.join(firsts, (F.col("digest") == F.col("same")) & (F.col("page_id") != F.col("first")), "left")
    # A record must not hold the beginning of another one, so payloads are also cut inside such text.
    stretches = F.split("payload", r"(?<=W)(?=ARC/1\.1\r\n)", -1)
    chunks = F.flatten(
        F.transform(
            F.transform(stretches, lambda s: s.cast("binary")),
            lambda s: F.transform(
                F.sequence(F.lit(0), F.greatest(F.octet_length(s) - 1, F.lit(0)).cast("int"), F.lit(chunk_bytes)),
                lambda at: F.substring(s, at + 1, F.lit(chunk_bytes)),
            ),
        )
    )
    revisit = F.col("first").isNotNull()
    parts = rows.withColumn("record", F.monotonically_increasing_id()).select(
        "*", F.posexplode(F.when(revisit, F.array(F.lit(b""))).otherwise(chunks)).alias("number", "content"),
        F.when(revisit, F.lit(1)).otherwise(F.size(chunks)).alias("parts"),
    )
    name = F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(":"), F.col("record").cast("string"))
    begins = F.col("number") == 0
    kind = F.when(~begins, "continuation").when(revisit, "revisit").otherwise("response")
    segmented = F.col("parts") > 1
    header = [
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", F.concat(name, F.lit(":"), F.col("number").cast("string"), F.lit(">"))),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _field("WARC-Payload-Length", F.col("bytes")),
        _field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        _field("WARC-Segment-Number", F.when(segmented, F.col("number") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~begins, F.concat(name, F.lit(":0>")))),
        _field("Content-Type", F.lit("text/html")),
        _field("Content-Length", F.octet_length("content")),
    ]
    lines = [F.coalesce(line, F.lit("")) for line in header]
    record = F.concat(F.lit(_VERSION), *lines, F.lit("\r\n"), F.col("content").cast("string"))
    parts.select(record.alias("value")).write.option("lineSep", _RECORD_END).text(path, compression="gzip")


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives below ``path``.

    (record_id, page_id, chunk, record_type, segmented, refers_to, stated_bytes, stated_digest, content)
    """
    raw = spark.read.option("lineSep", _RECORD_END + _VERSION).text(path)
    head = F.substring_index("value", _RECORD_END, 1)

    def field(name: str, pattern: str = r"([^\r\n]*)") -> Column:
        found = F.regexp_extract("head", rf"(?:^|\n){name}: {pattern}", 1)
        return F.when(found != "", found)

    rows = raw.where(F.length("value") > 0).select(head.alias("head"), F.col("value").cast("binary").alias("raw"))
    body = F.substring("raw", F.octet_length("head") + 5, field("Content-Length").cast("int"))
    return rows.select(
        field("WARC-Record-ID", r"<urn:page:(-?\d+:\d+):").alias("record_id"),
        field("WARC-Record-ID", r"<urn:page:(-?\d+):").cast("long").alias("page_id"),
        (F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)) - 1).alias("chunk"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Segment-Number").isNotNull().alias("segmented"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        field("WARC-Payload-Length").cast("long").alias("stated_bytes"),
        field("WARC-Payload-Digest", r"sha256:(\w+)").alias("stated_digest"),
        body.alias("content"),
    )


def _running_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each record, from chunks that come in order; only the digest's state is held."""
    record, size, digest = None, 0, hashlib.sha256()

    def result(records: list, sizes: list, digests: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(records, pa.string()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
            names=["record_id", "payload_bytes", "payload_digest"],
        )

    for batch in batches:
        done: tuple[list, list, list] = ([], [], [])
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            if name != record:
                if record is not None:
                    for column, value in zip(done, (record, size, digest.hexdigest())):
                        column.append(value)
                record, size, digest = name, 0, hashlib.sha256()
            chunk = content.as_buffer()
            size += chunk.size
            digest.update(chunk)
        yield result(*done)
    if record is not None:
        yield result([record], [size], [digest.hexdigest()])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each payload in the archives, with size and digest computed from what is stored.

    (page_id, payload_bytes, payload_digest, record_type, refers_to, intact).  Revisit records have no
    content; theirs are as stated in the record.  ``intact`` says whether stored and stated values agree.
    """
    chunks = read_chunks(spark, path)
    whole = chunks.where("not segmented").select(
        "page_id", "record_type", "refers_to", "stated_bytes", "stated_digest",
        F.when(F.col("record_type") == "revisit", F.col("stated_bytes"))
        .otherwise(F.octet_length("content").cast("long")).alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("stated_digest"))
        .otherwise(F.sha2("content", 256)).alias("payload_digest"),
    )
    parts = chunks.where("segmented")
    digests = (
        parts.select("record_id", "content", "chunk").repartition("record_id").sortWithinPartitions("record_id", "chunk")
        .select("record_id", "content")
        .mapInArrow(_running_digests, "record_id string, payload_bytes long, payload_digest string")
    )
    heads = parts.where("chunk = 0").drop("content")
    segmented = heads.join(digests, "record_id").select(whole.columns)
    return whole.unionByName(segmented).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        ((F.col("payload_bytes") == F.col("stated_bytes")) & (F.col("payload_digest") == F.col("stated_digest"))).alias("intact"),
    )
