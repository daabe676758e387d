"""Read and write Zstandard WARC archives with a shared dictionary (IIPC ``.warc.zst`` layout).

A file starts with a skippable frame that holds the dictionary. Each record is a separate frame, so
it supports random access by offset while still benefiting from redundancy across records.

All I/O uses Spark's own writer and reader, so it works on any file system that Spark supports, and
failed or retried tasks leave no orphaned files.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from switchcast.llm.batches import SLICE_BYTES, batch_by_size, slice_batches
from switchcast.llm.selection import text_or_empty
from switchcast.llm.skew import HotKeys, look_up, salted_join
from switchcast.sources.files import Folder
from switchcast.sources.scratch import materialize, materialize_with_metrics

ARCHIVE_SUFFIX = ".warc.zst"
# A skippable frame starts with its magic number and its size.
_SKIPPABLE_HEADER_FORMAT = "<II"
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
# Spark's text writer appends a line separator to each row, so use an empty skippable frame for it.
_END_OF_FILE = struct.pack(_SKIPPABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, 0).decode(
    "ascii"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_BROADCAST_BYTES = 16 << 20
_MAX_CONCURRENT_RENAMES = 32
# Sampled payloads are truncated to this length to bound the size of the dictionary training set.
_SAMPLE_RECORD_BYTES = 16 << 10
_RECORD_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, "
    "refers_to_record string, page_id long, url string, payload_digest string, "
    "payload_bytes long, payload binary"
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 << 20,
    dictionary_bytes: int = 110 << 10,
    sample_records: int = 2000,
    level: int = 3,
) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    ``page_id`` becomes a response record and the rest become revisit records. The dictionary is
    trained on about ``sample_records`` records, sampled by hash. The target file size is
    ``archive_bytes``. Payloads are not shuffled if the duplicate lookup table can be broadcast.

    Null html becomes an empty payload, and a missing URL is written as ``about:blank``. Rows that
    tie for the largest id are all responses; a null id ranks lowest. Payloads are never truncated,
    other columns are ignored, and empty input produces a folder with no archives.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.nullif(F.col("url").cast("string"), F.lit("")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    marked, row_count = _mark_revisits(rows, min_revisit_bytes)

    def serialize_records(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in slice_batches(batches, "payload"):
            yield from (_record(date=date, **row) for row in batch.to_pylist())

    stride = max(row_count // sample_records, 1)
    sample = (
        marked.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(stride)) == 0)
        .withColumn("payload", F.substring("payload", 1, _SAMPLE_RECORD_BYTES))
        .limit(2 * sample_records)
    )
    dictionary = build_dictionary(
        sorted(serialize_records(sample.toArrow().to_batches())), dictionary_bytes
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
        header = (
            struct.pack(_SKIPPABLE_HEADER_FORMAT, _DICTIONARY_MAGIC, len(dictionary))
            + dictionary
        )
        for frames in batch_by_size(
            map(compressor.compress, serialize_records(batches)), len, archive_bytes
        ):
            yield pa.record_batch({"archive": [b"".join([header, *frames])]})

    files = marked.mapInArrow(build_archives, "archive binary").select(
        F.col("archive").cast("string")
    )
    files.write.option("maxRecordsPerFile", 1).text(path, "none", lineSep=_END_OF_FILE)
    _add_archive_suffixes(Folder(pages.sparkSession, path))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read a folder written by :func:`write_archives`, returning one row per record.

    ``offset`` and ``length`` locate the record's frame in its ``archive``. The payload is null for
    revisits, and for all rows if ``payloads`` is false. A corrupt frame or a digest mismatch raises
    an error.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            dict(
                _parse(record, payloads),
                archive=file_path.as_py(),
                offset=offset,
                length=length,
            )
            for batch in batches
            for file_path, content in zip(batch["path"], batch["content"])
            for offset, length, record in read_frames(memoryview(content.as_buffer()))
        )
        for row_batch in batch_by_size(
            rows, lambda row: 1000 + len(row["payload"] or b""), SLICE_BYTES
        ):
            yield pa.RecordBatch.from_pylist(row_batch, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(parse_archives, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Enrich each revisit with its response's ``payload_bytes`` and page id (as ``refers_to``)."""
    records = materialize(records)
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop("payload_bytes")
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
    ).join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    resolved = look_up(revisits, originals.distinct(), ["refers_to_record"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def build_dictionary(records: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary. Small inputs are repeated, as training needs dozens of samples."""
    records = records or [_record(None, None, b"", "", None, "")]
    records = records * -(-64 // len(records))
    return zstandard.train_dictionary(
        size, records, k=256, d=8, split_point=1.0
    ).as_bytes()


def read_frames(data: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each record in an archive."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(data):
        magic, size = struct.unpack_from(_SKIPPABLE_HEADER_FORMAT, data, offset)
        if magic & ~0xF == _SKIPPABLE_MAGIC:
            offset += struct.calcsize(_SKIPPABLE_HEADER_FORMAT) + size
            if magic == _DICTIONARY_MAGIC:
                dictionary = zstandard.ZstdCompressionDict(
                    bytes(data[offset - size : offset])
                )
                decompressor = zstandard.ZstdDecompressor(dictionary)
            continue
        frame = decompressor.decompressobj()
        parts = []
        end = offset
        while not frame.eof:
            chunk = data[end : end + 8192]
            if not chunk:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(chunk))
            end += len(chunk)
        end -= len(frame.unused_data)
        yield offset, end - offset, b"".join(parts)
        offset = end


def _add_archive_suffixes(folder: Folder) -> None:
    """Rename committed files to the archive suffix, concurrently since each rename is a remote call."""
    names = [
        name
        for name, size in folder.files("").items()
        if name.endswith(".txt") and size
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                folder.rename,
                names,
                (name.removesuffix(".txt") + ARCHIVE_SUFFIX for name in names),
            )
        )


def _mark_revisits(rows: DataFrame, min_bytes: int) -> tuple[DataFrame, int]:
    """Add ``original`` (id and URL of the page a row revisits) and also return the row count."""
    metadata, input_metrics = materialize_with_metrics(
        rows.select("content", "page_id", "url", F.length("payload").alias("size")),
        total=F.count(F.lit(1)),
    )
    duplicates, duplicate_metrics = materialize_with_metrics(
        metadata.where(F.col("size") >= min_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
        .drop("copies"),
        size=F.sum(F.octet_length(F.concat_ws("", "original.url", "content"))),
    )
    if (duplicate_metrics["size"] or 0) <= _BROADCAST_BYTES:
        joined = rows.join(F.broadcast(duplicates), "content", "left")
    else:
        hot_keys = HotKeys(metadata, F.xxhash64("content"))
        joined = salted_join(rows, duplicates, ["content"], "left", hot_keys)
    is_different_page = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    return (
        joined.withColumn("original", F.when(is_different_page, F.col("original"))),
        input_metrics["total"],
    )


def _record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: str,
    original: dict | None,
    date: str,
) -> bytes:
    block = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, content, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, content, **original),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _parse(record: bytes, keep_payload: bool) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if _payload_digest(payload) != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
    return {
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload if keep_payload else None,
    }


def _record_id(date: str, content: str, page_id: int | None, url: str | None) -> str:
    """Build a deterministic id, so revisits can reference their response and retries are idempotent."""
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {content} {page_id} {url}').urn}>"
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_uri(url: str | None) -> str:
    """Percent-encode characters that are invalid in a URI, such as line breaks that would end a header."""
    return quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]")
