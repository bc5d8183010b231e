"""Read and write WARC archives with an index for random access.

The writer indexes the file, offset, length, URL and digest of every record. Readers filter the
index like any table and fetch only the selected byte ranges, sorting and coalescing nearby ones.
Each record is a separate gzip member, so standard WARC tools can also read the files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmark.functions.sql import exprs
from shelfmark.llm.tasks import prepare_workers, compute_shard_count, to_utf8_bytes
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.scratch import save

MAX_GAP_BYTES = 64 * 2**10
READ_BYTES = 4 * 2**20
TASK_BYTES = 64 * 2**20

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Extent(NamedTuple):
    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    *,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one WARC record per row and return the index (see ``INDEX_SCHEMA``).

    ``archive_dir`` must be a new directory on shared storage. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest id is stored as a response and
    the others as revisits of it. Null payloads are treated as empty, and null ids sort lowest. Rows
    that tie for the largest id are all responses. A null URL omits the URI header; spaces and
    control characters are percent-encoded in that header, but not in the index. Empty input returns
    an empty index.

    Each task attempt writes one uniquely named file, and the index references only the files from
    successful attempts.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    payloads = pages.select(
        col(id_col).cast("long").alias("page_id"),
        make_valid_utf8(col(url_col).cast("string")).alias("url"),
        to_utf8_bytes(payload_col).alias("payload"),
    )
    # The archive uses SHA-1 digests, but known collisions make them unsafe as a deduplication key.
    payloads = payloads.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    duplicate_groups = save(
        payloads.where(f"length(payload) >= {min_revisit_bytes:d}")
        .groupBy("content")
        .agg(*exprs("max(page_id) AS original", "count(*) AS copies"))
        .where("copies > 1")
    )
    records = skew_join(
        payloads, broadcast_if_small(duplicate_groups), ["content"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "IF(page_id <=> original, NULL, original) AS refers_to",
    )
    index = records.mapInArrow(
        partial(_write_warc_file, archive_dir, date), from_arrow_schema(INDEX_SCHEMA)
    )
    index.write.parquet(f"{archive_dir}/index")
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_records(
    index_rows: DataFrame, archive_dir: str, max_gap: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read one record (see ``RECORD_SCHEMA``) for each given row of the archive's index.

    A revisit is returned with the payload of its response, even if that response is not in
    ``index_rows``. Records at most ``max_gap`` bytes apart are fetched in one read. A payload that
    doesn't match its digest fails the job.
    """
    spark = index_rows.sparkSession
    prepare_workers(spark)
    extent_expr = "struct(file, offset, length)"
    responses = (
        read_index(spark, archive_dir)
        .where("record_type = 'response'")
        .groupBy(col("page_id").alias("refers_to"), "payload_digest")
        .agg(expr(f"min({extent_expr}) AS stored"))
    )
    requested = index_rows.selectExpr(
        "refers_to", "payload_digest", "payload_bytes", f"{extent_expr} AS own"
    )
    revisits = skew_join(
        requested.where("refers_to IS NOT NULL"),
        responses,
        ["refers_to", "payload_digest"],
    )
    extents = (
        requested.where("refers_to IS NULL")
        .selectExpr("own AS stored", "own", "payload_bytes")
        .unionByName(revisits.select("stored", "own", "payload_bytes"))
    )
    total_bytes = (
        requested.selectExpr("sum(payload_bytes + own.length)").first()[0] or 0
    )
    # The second key avoids skew by spreading revisits of a heavily duplicated page across tasks.
    partitioned = extents.repartitionByRange(
        compute_shard_count(spark, total_bytes, TASK_BYTES), "stored", "own"
    )
    return partitioned.sortWithinPartitions("stored", "own").mapInArrow(
        partial(_read_batches, archive_dir, max_gap), from_arrow_schema(RECORD_SCHEMA)
    )


def coalesce_extents(extents: Iterable[Extent], max_gap: int) -> list[list[Extent]]:
    """Deduplicate and sort extents, then group nearby ones into runs to fetch in a single read."""
    runs: list[list[Extent]] = []
    for extent in sorted(set(extents)):
        if (
            runs
            and extent.file == runs[-1][0].file
            and extent.offset - runs[-1][-1].end <= max_gap
            and extent.end - runs[-1][0].offset <= READ_BYTES
        ):
            runs[-1].append(extent)
        else:
            runs.append([extent])
    return runs


def _write_warc_file(
    archive_dir: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    (fs, root), file = (
        _resolve_filesystem(archive_dir),
        f"archives/{uuid.uuid4().hex}.warc.gz",
    )
    fs.create_dir(f"{root}/archives")
    with fs.open_output_stream(f"{root}/{file}", None, READ_BYTES) as stream:
        for batch in chain([first_batch], batches):
            entries = [
                _append_record(stream, page, date) | {"file": file}
                for page in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)


def _append_record(stream: pa.NativeFile, page: dict, date: str) -> dict:
    payload = page.pop("payload")
    entry = page | {
        "record_type": "response" if page["refers_to"] is None else "revisit",
        "payload_digest": _compute_payload_digest(payload),
        "payload_bytes": len(payload),
        "offset": stream.tell(),
    }
    gzip_member = zlib.compress(_format_record(entry, payload, date), 1, _GZIP_WBITS)
    return entry | {"length": stream.write(gzip_member)}


def _read_batches(
    archive_dir: str, max_gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fetch = partial(_fetch_records, *_resolve_filesystem(archive_dir), max_gap)
    for batch in batches:
        chunk_ids = batch["payload_bytes"].to_numpy().cumsum() // READ_BYTES
        for _, rows in groupby(zip(chunk_ids, batch.to_pylist()), lambda pair: pair[0]):
            extent_pairs = [
                (Extent(**row["own"]), Extent(**row["stored"])) for _, row in rows
            ]
            fetched = dict(fetch(extent for pair in extent_pairs for extent in pair))
            records = [
                _record_to_row(fetched[header_extent][0], fetched[payload_extent][1])
                for header_extent, payload_extent in extent_pairs
            ]
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _fetch_records(
    fs: pyarrow.fs.FileSystem, root: str, max_gap: int, extents: Iterable[Extent]
) -> Iterator[tuple[Extent, tuple[dict[str, str], bytes]]]:
    for file, runs in groupby(
        coalesce_extents(extents, max_gap), lambda run: run[0].file
    ):
        with fs.open_input_file(f"{root}/{file}") as stream:
            for run in runs:
                start = run[0].offset
                content = stream.read_at(run[-1].end - start, start)
                for extent in run:
                    gzip_member = content[extent.offset - start : extent.end - start]
                    yield extent, _parse_record(
                        zlib.decompress(gzip_member, _GZIP_WBITS)
                    )


def _format_record(entry: dict, payload: bytes, date: str) -> bytes:
    digest = entry["payload_digest"]
    url = entry["url"]
    is_revisit = entry["refers_to"] is not None
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if is_revisit else payload)
    )
    headers = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": _make_record_id(entry["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(entry["refers_to"], digest) if is_revisit else None
        ),
        "Page-ID": entry["page_id"],
        "Refers-To-Page-ID": entry["refers_to"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]


def _record_to_row(headers: dict[str, str], payload: bytes) -> dict:
    digest = _compute_payload_digest(payload)
    if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise OSError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers.get("WARC-Target-URI"),
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_digest": digest,
        "payload": payload,
    }


def _compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path, which is not URL-encoded, to an Arrow filesystem and path."""
    if path.startswith(("/", "file:")):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )
