"""Web captures as WARC archives: writing, reading, and assembling each capture from its records.

A capture is three records: the request, the response (or a revisit, which refers to an earlier capture with the
same payload instead of repeating it) and metadata.  Request and metadata name the response in
``WARC-Concurrent-To``; the reader joins the three again through it, wherever in the archive they are.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.common import BLOCK_BYTES, stored
from gradewise.sources.storage import new_work_dir
from gradewise.sources.tables import read_table

#: Payloads shorter than this are always stored, as a revisit record would save nothing.
REVISIT_BYTES = 1000
#: Records of an archive file at most.
FILE_RECORDS = 60_000
END = "\r\n\r\n"
FIELDS = {"WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Concurrent-To": "concurrent_to", "WARC-Target-URI": "target_uri",
          "WARC-Payload-Digest": "payload_digest"}


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` with the payload's size and SHA-1, and in ``refers_to`` the capture a revisit refers to.

    Of equal payloads of ``REVISIT_BYTES`` or more, that with the largest ``page_id`` is stored.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("html").cast("long"), "payload_digest": F.sha1("html")})
    digests = stored(rows.where((F.col("payload_bytes") >= REVISIT_BYTES) & F.col("page_id").isNotNull()).select("page_id", "payload_digest"))
    kept = digests.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(kept, "payload_digest").where("page_id <> refers_to").select("page_id", F.col("payload_digest").alias("digest"), "refers_to").distinct()
    return rows.join(revisits, (rows.page_id == revisits.page_id) & (rows.payload_digest == revisits.digest), "left").select(*[rows[c] for c in rows.columns], "refers_to")


def write_archives(captures: DataFrame, path: str) -> None:
    """Write ``captures``, as :func:`with_revisits` gives them, to compressed WARC files in the new folder ``path``; equal rows are captures of their own."""
    captures = captures.withColumn("capture", F.uuid())

    def urn(kind: str) -> Column:
        h = F.md5(F.concat_ws("\n", F.lit(kind), "capture"))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))

    def record(kind: Column, record_id: Column, fields: dict[str, Column], content: Column) -> Column:
        lines = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
                 "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20]+", "%20"), **fields, "Content-Length": F.octet_length(content).cast("string")}
        return F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(F.concat(F.lit(f"{k}: "), v, F.lit("\r\n")), F.lit("")) for k, v in lines.items()], F.lit("\r\n"), content)

    again, main = F.col("refers_to").isNotNull(), urn("response")
    response = record(F.when(again, "revisit").otherwise("response"), main, {
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"), "Content-Type": F.lit("application/http;msgtype=response"),
        "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")},
        F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), F.when(again, "").otherwise(F.col("html"))))
    request = record(F.lit("request"), urn("request"), {"WARC-Concurrent-To": main, "Content-Type": F.lit("application/http;msgtype=request")}, F.lit("GET / HTTP/1.1\r\n\r\n"))
    facts = F.concat_ws("\r\n", *[F.concat(F.lit(f"{c}: "), F.col(c).cast("string")) for c in ("page_id", "payload_bytes", "refers_to")])
    metadata = record(F.lit("metadata"), urn("metadata"), {"WARC-Concurrent-To": main, "Content-Type": F.lit("application/warc-fields")}, facts)
    (captures.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def records(archive: bytes) -> Iterator[dict]:
    """The records of a compressed WARC file; ``content`` holds what follows a record's header."""
    with gzip.open(io.BytesIO(archive)) as f:
        while line := f.readline():
            if line.strip() == b"":
                continue
            header = {}
            while line := f.readline().strip():
                name, _, value = line.decode().partition(":")
                header[name] = value.strip()
            yield {column: header.get(name) for name, column in FIELDS.items()} | {"content": f.read(int(header["Content-Length"]))}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``: header fields, a response's payload, and metadata as a map."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for row in records(archive.as_py()):
                    content, size = row.pop("content"), size + len(row)
                    facts = dict(x.split(": ", 1) for x in content.decode().splitlines()) if row["type"] == "metadata" else {}
                    payload = content.partition(b"\r\n\r\n")[2] if row["type"] == "response" else None
                    rows.append(row | {"facts": list(facts.items()), "payload": payload, "payload_sha1": payload is not None and hashlib.sha1(payload).hexdigest() or None})
                    size += len(content)
                    if size > BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    text = [*FIELDS.values(), "payload_sha1"]
    schema = pa.schema([*[(c, pa.string()) for c in text], ("facts", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(run, ", ".join(f"{c} string" for c in text) + ", facts map<string,string>, payload binary")


def assemble(parts: DataFrame) -> DataFrame:
    """One row per capture of :func:`read_records`: ``capture_id``, ``target_uri`` and the nested ``request``, ``response`` and ``metadata``.

    A capture whose request or metadata is missing has null there.  Records that repeat are one.
    """
    of = lambda c, *kinds: F.any_value(F.when(F.col("type").isin(*kinds), F.col(c)), F.lit(True))
    main = ("response", "revisit")
    return (parts.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(of("target_uri", *main).alias("target_uri"), of("record_id", "request").alias("request_id"), of("type", *main).alias("type"),
                 of("payload_digest", *main).alias("digest"), of("payload", *main).alias("payload"), of("payload_sha1", *main).alias("sha1"),
                 of("record_id", "metadata").alias("metadata_id"), of("facts", "metadata").alias("facts"))
            .select("capture_id", "target_uri", F.struct(F.col("request_id").alias("record_id")).alias("request"),
                    F.struct("type", F.regexp_replace("digest", "^sha1:", "").alias("payload_digest"), "payload", F.col("sha1").alias("payload_sha1")).alias("response"),
                    F.struct(F.col("metadata_id").alias("record_id"), "facts").alias("metadata")))


def archived_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back, with its payload's digest and the capture a revisit refers to.

    A null page has an empty payload.  Every row is a capture, also one that repeats another.
    """
    path = new_work_dir(spark, "warc")
    write_archives(with_revisits(read_table(spark, base_dir, "pages")), path)
    fact = lambda name: F.col("metadata.facts")[name].cast("long")
    return assemble(read_records(spark, path)).select(
        fact("page_id").alias("page_id"), fact("payload_bytes").alias("payload_bytes"),
        F.coalesce("response.payload_sha1", "response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"), fact("refers_to").alias("refers_to"))
