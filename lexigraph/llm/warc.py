"""Write and read web archives in the WARC 1.1 format (ISO 28500).

Both directions use Spark's built-in file sources, so they work on any file system and a retried
task leaves no duplicate files. Output is uncompressed, so a record can be read by its offset.
Reads are streamed, so an archive may be far larger than task memory. On platforms where the file
split size cannot be configured, each archive is loaded whole instead and must fit in task memory.
"""

import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lexigraph.plans.lineage import fresh_table, release_tables
from lexigraph.plans.settings import bind_to_session, separate_session
from lexigraph.plans.skew import size_aware_join

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 16 * 1024 * 1024

_CRLF = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 4 * 1024 * 1024

# Disable file splitting: record boundaries can only be found by parsing from the start of a file.
_WHOLE_FILE_CONF = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), 2**38
)

_ID_PREFIX = "urn:lexigraph:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record and the others as revisit records that refer to it.

    Null html defaults to an empty string, a null URL to the record id, and a null timestamp to the
    Unix epoch. Line breaks in URLs are percent-encoded. Duplicate rows are all written, rows with
    a null id are dropped, and other columns are ignored. Empty input produces an archive with no
    records. Files roll over after the record that reaches ``archive_bytes``, so a page can be any
    size as long as a few copies of it fit in task memory.
    """
    html = F.coalesce("html", F.lit(""))
    captures = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        "url",
        html.alias("html"),
        F.coalesce(F.unix_seconds(captured_at), F.lit(0)).alias("seconds"),
        F.octet_length(html).alias("size"),
        F.sha2(html, 256).alias("digest"),
    )
    digests = fresh_table(captures.select("page_id", "size", "digest"))
    revisits = _find_revisits(digests.where(F.col("size") >= min_revisit_bytes))
    captures = size_aware_join(captures, revisits, ["page_id", "digest"], "left")
    records = captures.select(_record().cast("binary").alias("record"))

    def pack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_iter = (
            record for batch in batches for record in batch["record"].to_pylist()
        )
        for archive_records in _batch_by_size(record_iter, len, archive_bytes):
            yield pa.record_batch({"archive": [_BLANK_LINE.join(archive_records)]})

    archives = records.mapInArrow(pack_archives, "archive binary").select(
        F.col("archive").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(output_dir, lineSep=2 * _CRLF)
    release_tables(digests, revisits)


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read uncompressed or ``.gz`` WARC files into a DataFrame with one row per record.

    Each row has the record's ``archive``, ``offset`` and ``length``, its main headers, and the
    payload size and SHA-256 digest. Payload bytes are included if ``with_payloads`` is true.

    Revisit records report the size and digest of the original payload but have a null payload.
    ``page_id`` and ``refers_to`` are populated for records written by ``write_warc``. A malformed
    record, or a payload that does not match its SHA-256 header, fails the job.
    """

    def extract_page_id(id_col: str) -> Column:
        return F.regexp_extract(id_col, rf"^<{_ID_PREFIX}(-?\d+)>$", 1).try_cast("long")

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for archive, archive_rows in itertools.groupby(rows, itemgetter(0)):
            records = _parse_records(
                archive, map(itemgetter(1), archive_rows), with_payloads
            )
            for record_batch in _batch_by_size(
                records, itemgetter("length"), _BATCH_BYTES
            ):
                yield pa.RecordBatch.from_pylist(record_batch, _RECORD_SCHEMA)

    session = separate_session(spark, _WHOLE_FILE_CONF)
    may_split = any(
        session.conf.get(key) != str(size) for key, size in _WHOLE_FILE_CONF.items()
    )
    chunks = session.read.text(path, wholetext=may_split, lineSep=2 * _CRLF)
    chunks = chunks.select("_metadata.file_path", F.col("value").cast("binary"))
    parsed = bind_to_session(spark, chunks).mapInArrow(
        parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    )
    return parsed.withColumns(
        {
            "captured_at": F.col("captured_at").try_cast("timestamp"),
            "page_id": extract_page_id("record_id"),
            "refers_to": extract_page_id("original_id"),
        }
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return ``(page_id, digest, refers_to)`` for pages that duplicate a lower id's payload."""
    originals = fresh_table(
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
        .where(F.col("refers_to") < F.col("last"))
        .drop("last")
    )
    duplicates = size_aware_join(digests, originals, ["digest"]).where(
        "page_id > refers_to"
    )
    revisits = fresh_table(
        duplicates.select("page_id", "digest", "refers_to").distinct()
    )
    release_tables(originals)
    return revisits


def _record() -> Column:
    """Serialize a row as a WARC record without the trailing blank line, omitting null headers."""

    def format_header(name: str, *parts: Column | str) -> Column:
        return F.concat(
            F.lit(f"{name}: "), *(F.lit(part).cast("string") for part in parts)
        )

    def join_lines(*parts: Column | str) -> Column:
        return F.concat_ws(_CRLF, *map(F.lit, parts))

    page_id = F.col("page_id")
    is_revisit = F.col("refers_to").isNotNull()
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    utc_timestamp = F.timestamp_add(
        "SECOND", "seconds", F.lit("1970-01-01").cast("timestamp_ntz")
    )
    block = join_lines(
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        format_header("Content-Length", F.col("size")),
        "",
        F.when(is_revisit, "").otherwise(F.col("html")),
    )
    return join_lines(
        "WARC/1.1",
        format_header("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        format_header("WARC-Record-ID", f"<{_ID_PREFIX}", page_id, ">"),
        format_header(
            "WARC-Date", F.translate(utc_timestamp.cast("string"), " ", "T"), "Z"
        ),
        format_header(
            "WARC-Target-URI", F.coalesce(url, F.concat(F.lit(_ID_PREFIX), page_id))
        ),
        format_header("WARC-Payload-Digest", "sha256:", F.col("digest")),
        format_header("WARC-Profile", F.when(is_revisit, _REVISIT_PROFILE)),
        format_header("WARC-Refers-To", f"<{_ID_PREFIX}", F.col("refers_to"), ">"),
        "Content-Type: application/http; msgtype=response",
        format_header("Content-Length", F.octet_length(block)),
        "",
        block,
    )


def _batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch items until each batch reaches ``limit`` bytes, counting a blank line per item."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        if (size := size + size_fn(item) + len(_BLANK_LINE)) >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _iter_records(
    archive: str, chunks: Iterator[bytes]
) -> Iterator[tuple[int, int, dict, bytes]]:
    """Yield ``(offset, length, headers, block)`` per record from blank-line-delimited chunks.

    A content block may end in line breaks, so chunk and record boundaries do not always align.
    """
    buffer, offset, length = bytearray(), 0, None
    for chunk in chunks:
        buffer += chunk + _BLANK_LINE
        while len(buffer) >= (length or len(_BLANK_LINE) + 1):
            if length is None:
                block_start = buffer.find(_BLANK_LINE) + len(_BLANK_LINE)
                headers, _ = _parse_headers(buffer[:block_start])
                content_length = headers.get("content-length", "")
                if not (buffer.startswith(b"WARC/1.") and content_length.isdecimal()):
                    raise ValueError(
                        f"broken record at byte {offset} of {archive}: no header"
                    )
                length = block_start + int(content_length) + len(_BLANK_LINE)
            elif buffer.endswith(_BLANK_LINE, 0, length):
                yield offset, length, headers, bytes(
                    buffer[block_start : length - len(_BLANK_LINE)]
                )
                del buffer[:length]
                offset, length = offset + length, None
            else:
                raise ValueError(
                    f"broken record at byte {offset} of {archive}: wrong length"
                )
    if buffer not in (b"", _BLANK_LINE):
        raise ValueError(f"broken record at byte {offset} of {archive}: cut off")


def _parse_records(
    archive: str, chunks: Iterator[bytes], with_payloads: bool
) -> Iterator[dict]:
    for offset, length, headers, block in _iter_records(archive, chunks):
        http_headers, payload = {}, block
        if headers.get("content-type", "").startswith("application/http"):
            http_headers, payload = _parse_headers(block)

        algorithm, _, expected_digest = headers.get(
            "warc-payload-digest", ""
        ).partition(":")
        expected_digest = (
            expected_digest.lower()
            if algorithm == "sha256" and len(expected_digest) == 64
            else None
        )
        if headers.get("warc-type") == "revisit":
            size = http_headers.get("content-length", "")
            payload = None
            n_bytes = int(size) if size.isdecimal() else None
            digest = expected_digest
        else:
            n_bytes = len(payload)
            digest = hashlib.sha256(payload).hexdigest()
            if expected_digest not in (None, digest):
                raise ValueError(f"wrong payload digest at byte {offset} of {archive}")
        yield {
            "archive": archive,
            "offset": offset,
            "length": length,
            "record_type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id"),
            "original_id": headers.get("warc-refers-to"),
            "url": headers.get("warc-target-uri"),
            "captured_at": headers.get("warc-date"),
            "payload_bytes": n_bytes,
            "payload_digest": digest,
            "payload": payload if with_payloads else None,
        }
        offset += length


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message at the first blank line into headers, keyed by lowercase name, and body."""
    head, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split(_CRLF)[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body
