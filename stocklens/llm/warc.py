"""Write web pages to WARC archives, and read archives as a table of payload chunks.

Tasks stream the files through pyarrow's file systems, so archives can be on a shared mount, HDFS
or an object store. Note that pyarrow resolves its own credentials and does not use Hadoop's.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from stocklens.llm.blocks import BLOCK_BYTES, blocks
from stocklens.llm.documents import nulls_last, stored
from stocklens.llm.warc_format import read_chunks, write_record
from stocklens.operators.joins import salted_lookup_join, repartition_for_compute
from stocklens.operators.measures import union_by_name
from stocklens.sources import files

CHUNK_BYTES = 2**16
# Roll over to a new archive at this size. Each archive is read by a single task.
ARCHIVE_BYTES = 2**27

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_CHUNK_SCHEMA = (
    "archive string, record_id string, chunk_number long, chunk binary, payload_bytes long, payload_digest string,"
    " is_last boolean, headers map<string, string>, intact boolean"
)
# Approximate per-row overhead of the columns other than `chunk`.
_ROW_BYTES = 512
# A digest shared by more pages than this is salted across multiple tasks.
_COPIES_PER_TASK = 1000


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) into a new folder, and return its manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes
    a response record and the others become revisit records referring to it. The manifest, stored in
    `<folder>/manifest`, lists each `archive` with its number of `records`. Always read archives via
    the manifest, because retried tasks may leave orphaned files.

    A null `html` is an empty payload, and a null `url` is written as `about:blank`. Null ids sort
    last. Pages that tie on the smallest id are all responses, and duplicate rows produce duplicate
    records. Empty input gives an empty manifest. Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = pages.select(
        col("page_id").cast("long"),
        nulls_last("page_id").alias("rank"),
        make_valid_utf8(coalesce(col("url").cast("string"), lit("about:blank"))).alias(
            "url"
        ),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    by_digest = records.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min(struct("rank", "page_id", "url")).alias("original"),
        count("*").alias("copies"),
    )
    originals = stored(originals.where("copies > 1"))
    records = salted_lookup_join(
        records,
        originals.drop("copies"),
        "digest",
        counts=originals.drop("original"),
        rows_per_task=_COPIES_PER_TASK,
    )
    records = records.withColumn(
        "original", when(col("rank") > col("original.rank"), col("original"))
    )

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_partition, files.qualify_path(spark, folder), date, archive_bytes
    )
    manifest = records.mapInArrow(write, "archive string, records long")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_archive_chunks(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Stream the plain or gzipped files named in column `archive` as one row per `record_id` and `chunk_number`.

    Each row holds up to `chunk_bytes` of payload in `chunk`, with the cumulative `payload_bytes` and
    SHA-256 `payload_digest`. The final row (`is_last`) also has the record's `headers`, and `intact`
    is true if the payload matches the declared digest. Tasks never need to buffer a whole record.
    Payloads exclude HTTP headers. A truncated or malformed archive fails the job.
    """
    if chunk_bytes < 1:
        raise ValueError(f"A chunk needs at least one byte, not {chunk_bytes}")
    read = partial(
        _read_partition, to_arrow_schema(DataType.fromDDL(_CHUNK_SCHEMA)), chunk_bytes
    )
    return repartition_for_compute(
        archives.select("archive").dropna(), "archive"
    ).mapInArrow(read, _CHUNK_SCHEMA)


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Summarize a chunk table as one row per record, giving each revisit its response's payload stats.

    Returns `record_id`, `page_id`, `url`, `record_type`, `payload_bytes`, `payload_digest`,
    `n_chunks` and `intact`, and for a revisit the response's page id as `refers_to`. The last five
    are null for a revisit whose response is not in the table.
    """
    headers = col("headers")
    stat_cols = ["payload_bytes", "payload_digest", "n_chunks", "intact"]
    records = stored(
        chunks.where("is_last")
        .withColumn("n_chunks", col("chunk_number") + 1)
        .select(
            "record_id",
            headers["page-id"].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-type"].alias("record_type"),
            headers["warc-refers-to"].alias("response_id"),
            *stat_cols,
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where(~is_revisit).groupBy(
        col("record_id").alias("response_id")
    )
    responses = responses.agg(
        F.min("page_id").alias("refers_to"),
        *(F.min(name).alias(name) for name in stat_cols),
    )
    revisits = salted_lookup_join(
        records.where(is_revisit).drop(*stat_cols), responses, "response_id"
    )
    return union_by_name(records.where(~is_revisit), revisits).drop("response_id")


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return a URI's file system and path. Hadoop's `s3a` and `s3n` are mapped to `s3`, as pyarrow requires."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_partition(
    folder: str, date: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_file_system(folder)
    pages = (page for block in blocks(batches) for page in block.to_pylist())
    for first_page in pages:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=BLOCK_BYTES
        ) as archive:
            n_records = 0
            for page in chain([first_page], pages):
                write_record(archive, *_build_record(page, date))
                n_records += 1
                if archive.tell() >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [f"{folder}/{file_name}"], "records": [n_records]}
        )


def _build_record(page: dict, date: str) -> tuple[dict, Iterable[bytes]]:
    """Return a page's WARC headers and its content block in chunks."""
    original = page["original"]
    payload = memoryview(page["payload"])
    http_headers = _HTTP_HEADER_TEMPLATE % len(payload)
    body = b"" if original else payload
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + len(body),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, page["digest"]),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URL_SAFE_CHARS),
            "WARC-Refers-To-Date": date,
        }
    return headers, chain(
        [http_headers],
        (
            body[start : start + CHUNK_BYTES]
            for start in range(0, len(body), CHUNK_BYTES)
        ),
    )


def _make_record_id(page: dict, digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    name = f"{page['url']} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read_partition(
    schema: pa.Schema, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["archive"].to_pylist()):
        file_system, path = _resolve_file_system(uri)
        with file_system.open_input_stream(
            path, compression=None, buffer_size=BLOCK_BYTES
        ) as raw:
            archive = (
                gzip.GzipFile(fileobj=raw, mode="rb")
                if path.endswith(".gz")
                else io.BufferedReader(raw)
            )
            for chunk in read_chunks(archive, chunk_bytes):
                rows.append((uri, *chunk))
                buffered_bytes += len(chunk.chunk) + _ROW_BYTES
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(schema))
                    )
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
