"""Web archives (WARC): write pages as records, read them back, and put records
together again that were cut into segments.

Long records are continued in segments of bounded size. A reader groups the
segments by the identifier of their first one, orders them by number, checks the
total length, and undoes the chunked framing of the HTTP message inside.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.shared import shared_folder
from lakesmith.tables import load

SEGMENT_BYTES = 1 << 16
RECORDS_PER_FILE = 1024
CHUNK_BYTES = 1 << 13
#: Payloads from this size on are stored once and revisited afterwards.
REVISIT_BYTES = 1000

HTTP_TYPE = "application/http; msgtype=response"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
    "segment int, total_length long, block binary"
)


def frame_chunks(body: bytes) -> bytes:
    """Chunked transfer framing of an HTTP body."""
    chunks = [body[i : i + CHUNK_BYTES] for i in range(0, len(body), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def unframe_chunks(framed: bytes) -> bytes:
    """The body inside chunked transfer framing; extensions and trailers are ignored."""
    parts, at = [], 0
    while True:
        line_end = framed.index(b"\r\n", at)
        size = int(framed[at:line_end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(framed[line_end + 2 : line_end + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("a chunk ends early")
        at = line_end + 2 + size + 2


def _fields(pairs: list[tuple[str, object]]) -> bytes:
    """Header lines; control characters in values become spaces, absent values no line."""
    clean = str.maketrans({c: " " for c in [*range(32), 127]})
    return "".join(f"{k}: {str(v).translate(clean)}\r\n" for k, v in pairs if v is not None).encode() + b"\r\n"


def build_records(page: dict, written: str) -> list[bytes]:
    """The WARC records of one page: a response, continued in segments when it is long, or a revisit."""
    payload = page["payload"] or b""
    revisit = page["refers_to"] is not None
    if revisit:
        block = b"HTTP/1.1 200 OK\r\n" + _fields([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    else:
        block = b"HTTP/1.1 200 OK\r\n" + _fields([("Content-Type", "text/html; charset=utf-8"), ("Transfer-Encoding", "chunked")])
        block += frame_chunks(payload)
    pieces = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    records = []
    for number, piece in enumerate(pieces, 1):
        first, last = number == 1, number == len(pieces)
        header = [
            ("WARC-Type", "continuation" if not first else "revisit" if revisit else "response"),
            ("WARC-Record-ID", f"<{page['record_id']}>" if first else f"<{page['record_id']}:{number}>"),
            ("WARC-Date", written),
            ("WARC-Target-URI", page["target_uri"]),
            ("WARC-Payload-Digest", f"sha1:{page['payload_digest']}" if first else None),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
            ("WARC-Refers-To", f"<{page['refers_to']}>" if revisit else None),
            ("WARC-Segment-Number", number if len(pieces) > 1 else None),
            ("WARC-Segment-Origin-ID", None if first else f"<{page['record_id']}>"),
            ("WARC-Segment-Total-Length", len(block) if last and not first else None),
            ("Content-Type", HTTP_TYPE if first else None),
            ("Content-Length", len(piece)),
        ]
        records.append(b"WARC/1.1\r\n" + _fields(header) + piece)
    return records


def write_archives(pages: DataFrame, path: str) -> None:
    """Write gzipped WARC files to a new folder.

    ``pages`` has record_id, target_uri, payload (string or binary), payload_digest
    (hex SHA-1) and refers_to (the record whose payload this one repeats, or null).
    The line separator of Spark's text writer is what ends a WARC record.
    """
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256).to_pylist()
                yield pa.record_batch([pa.array([r for p in rows for r in build_records(p, written)], pa.binary())], ["record"])

    columns = pages.select("record_id", "target_uri", F.col("payload").cast("binary").alias("payload"), "payload_digest", "refers_to")
    records = columns.mapInArrow(build, "record binary").select(F.col("record").cast("string").alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one WARC file."""
    at = 0
    while at < len(content):
        head_end = content.index(b"\r\n\r\n", at)
        lines = content[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
        header = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(header["content-length"])
        bare = {k: v.strip("<>") for k, v in header.items() if k in ("warc-record-id", "warc-segment-origin-id", "warc-refers-to")}
        yield {
            "record_id": bare.get("warc-segment-origin-id", bare["warc-record-id"]),
            "record_type": header["warc-type"],
            "target_uri": header.get("warc-target-uri"),
            "payload_digest": header.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "refers_to": bare.get("warc-refers-to"),
            "segment": int(header["warc-segment-number"]) if "warc-segment-number" in header else None,
            "total_length": int(header["warc-segment-total-length"]) if "warc-segment-total-length" in header else None,
            "block": content[head_end + 4 : head_end + 4 + size],
        }
        at = head_end + 4 + size + 4


def _records(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "payload_digest", "refers_to")]
            + [("segment", pa.int32()), ("total_length", pa.int64()), ("block", pa.binary())]
        )
        for batch in batches:
            for content in batch.column(0):
                held = content.as_py()
                held = gzip.decompress(held) if held[:2] == b"\x1f\x8b" else held
                yield pa.RecordBatch.from_pylist([r for r in parse_archive(held) if (r["segment"] is not None) == segmented], schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files back, one row per original record.

    Returns record_id, record_type, target_uri, payload (null for revisits),
    payload_bytes, payload_digest, refers_to and ``complete``: all segments are there
    and the payload has the digest that its header names. Only segmented records are
    shuffled. Records written twice under one identifier come back twice.
    """
    whole = _records(spark, path, False).select(
        "record_id", "record_type", "target_uri", "payload_digest", "refers_to", F.lit(True).alias("all_there"), "block"
    )
    first = F.col("segment") == 1

    @F.arrow_udf("binary")
    def join_blocks(parts: pa.Array) -> pa.Array:
        return pa.array([b"".join(part["block"] for part in row) for row in parts.to_pylist()], pa.binary())

    joined = (
        _records(spark, path, True)
        .groupBy("record_id")
        .agg(
            *[F.max(F.when(first, F.col(c))).alias(c) for c in ("record_type", "target_uri", "payload_digest", "refers_to")],
            F.max("total_length").alias("total_length"),
            F.count_if(first).cast("int").alias("copies"),
            F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"),
        )
        .withColumn("block", join_blocks("parts"))
        .withColumn("all_there", F.coalesce(F.octet_length("block") == F.col("total_length"), F.lit(False)))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.greatest("copies", F.lit(1)))))
    )

    @F.arrow_udf("struct<payload:binary,stated:bigint>")
    def open_message(blocks: pa.Array) -> pa.Array:
        out = []
        for block in blocks:
            head, _, body = block.as_py().partition(b"\r\n\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
            try:
                payload = unframe_chunks(body) if fields.get(b"transfer-encoding") == b"chunked" else body
            except ValueError:
                payload = None
            out.append({"payload": payload, "stated": int(fields[b"content-length"]) if b"content-length" in fields else None})
        return pa.array(out, pa.struct([("payload", pa.binary()), ("stated", pa.int64())]))

    revisit = F.col("record_type") == "revisit"
    opened = whole.union(joined.select(*whole.columns)).withColumn("message", open_message("block"))
    payload = F.when(~revisit, F.col("message.payload"))
    return opened.select(
        "record_id",
        "record_type",
        "target_uri",
        payload.alias("payload"),
        F.when(revisit, F.col("message.stated")).otherwise(F.octet_length("message.payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.sha1(payload)).alias("payload_digest"),
        "refers_to",
        (F.col("all_there") & (revisit | F.coalesce(F.sha1(payload) == F.col("payload_digest"), F.lit(False)))).alias("complete"),
    )


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read the archives back. Of pages with equal payloads the
    one of largest page_id is stored, the others revisit it; short ones are all stored."""
    payload = F.coalesce("html", F.lit(""))
    pages = load(spark, tables_dir, "pages").select(
        "page_id", F.col("url").alias("target_uri"), payload.alias("payload"), F.sha1(payload.cast("binary")).alias("payload_digest")
    )
    stored_once = (
        pages.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy(F.col("payload_digest").alias("of_digest"))
        .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
        .hint("shuffle_hash")
    )

    def name(page_id: str):
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("none")), F.lit(":"), "payload_digest")

    repeats = F.col("kept_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept_id"))
    path = f"{shared_folder(spark)}/lakesmith/archives-{uuid.uuid4().hex}"
    write_archives(
        pages.join(stored_once, F.col("payload_digest") == F.col("of_digest"), "left")
        .withColumn("record_id", name("page_id"))
        .withColumn("refers_to", F.when(repeats, name("kept_id"))),
        path,
    )

    def page(record: str):
        return F.regexp_extract(record, r"^urn:page:(-?\d+):", 1).try_cast("long")

    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "complete"
    )
