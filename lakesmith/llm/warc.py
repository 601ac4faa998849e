"""Write and read web pages as dictionary-compressed WARC archives.

Each record is compressed independently, so it can be fetched by offset. A Zstandard dictionary
trained on the records lets their shared markup and headers still compress well.

    <folder>/archives/<name>.warc.zst   written by the tasks, through PyArrow's file systems
    <folder>/index/                     Parquet: the archive, offset and length of every record

Spark commits the index, and only the archives it references are part of the output. Orphaned files
from failed or duplicate task attempts are therefore never read.
"""

import base64
import hashlib
import io
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    nullif,
    sha1,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakesmith.llm.staging import (
    ARROW_BATCH_BYTES,
    limit_arrow_batches,
    salted_join,
    write_to_scratch,
)
from lakesmith.llm.warc_format import (
    build_dictionary_frame,
    format_header,
    format_record,
    parse_header,
    read_records,
    make_record_compressor,
)

INDEX_SCHEMA = (
    "page_id long, record_type string, archive string, offset long, length long"
)
RECORD_SCHEMA = """
    page_id long, url string, record_type string, refers_to long, payload_bytes long,
    payload_digest string, payload binary"""

# The standard WARC profile for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

# Dictionary training needs a minimum number of samples, and does not benefit from very long ones.
_MIN_SAMPLES = 16
_MAX_SAMPLE_BYTES_PER_RECORD = 1 << 15


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    sample_records: int = 2000,
    dictionary_bytes: int = 112_640,
    level: int = 3,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write each row's `html`, `page_id` and `url` to archives in a new folder; return the index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a response record and the others become revisits of it. The dictionary is trained on
    up to `sample_records` records sampled across the table, which affects archive size but never
    content.

    A null html becomes an empty payload, and a null url becomes `about:blank`. Characters not
    allowed in a URI are percent-encoded. Null ids sort first, and rows tied for the largest id are
    all responses; duplicate rows produce duplicate records. Each page is one record, regardless of
    size. Other columns are ignored. Empty input produces an empty index and no archives.
    """
    spark = pages.sparkSession
    limit_arrow_batches(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif("url", lit("")), lit("about:blank")).alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    dictionary = _train_dictionary(captures, date, sample_records, dictionary_bytes)
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = make_record_compressor(dictionary, level).compress
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        frames = ((row, compress(_record(row, date))) for row in rows)
        return _to_record_batches(
            _write_archives(frames, folder, dictionary, archive_bytes), schema
        )

    index = _with_originals(captures, min_revisit_bytes).mapInArrow(
        write_partition, INDEX_SCHEMA
    )
    index.write.parquet(f"{folder}/index")
    return _read_index(spark, folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the records from the archives in a folder written by `write_warc`.

    `payload_bytes` and `payload_digest` (hex SHA-1) describe the full payload, even for revisits.
    A revisit has a null `payload`, and its `refers_to` is the id of its response. A corrupt or
    truncated archive raises an error.
    """
    archives = write_to_scratch(_read_index(spark, folder).groupBy("archive").count())
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _to_record_batches(
                _read_archive(folder, row["archive"], row["count"]), schema
            )

    return archives.repartition(max(1, archives.count())).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _with_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an `original` column with the id and url of the response each revisit refers to."""
    with_digest = captures.withColumn("digest", sha1("payload"))
    duplicates = write_to_scratch(
        with_digest.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("count")
        )
        .where(col("count") > 1)
    )
    page_key = ["page_id", "url"]
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    return salted_join(
        with_digest, duplicates, "digest", "left", spread_by=page_key, counts=duplicates
    ).select(*page_key, "payload", when(is_revisit, col("original")).alias("original"))


def _train_dictionary(
    captures: DataFrame, date: str, sample_records: int, size: int
) -> bytes:
    """Train a Zstandard dictionary on sampled records, with each payload truncated to 32 KiB."""
    # Oversample by a factor of two so that a small sample does not come out empty.
    fraction = min(
        1.0, 2 * max(sample_records, _MIN_SAMPLES) / max(1, captures.count())
    )
    sample = (
        captures.sample(fraction, seed=0)
        .withColumn("payload", substring("payload", 1, _MAX_SAMPLE_BYTES_PER_RECORD))
        .orderBy(xxhash64("page_id", "url"))
        .take(sample_records)
    )
    if not sample:
        return b""
    records = [_record(row.asDict(), date) for row in sample]
    records *= math.ceil(_MIN_SAMPLES / len(records))
    return zstandard.train_dictionary(size, records, k=1024, d=8).as_bytes()


def _record(capture: dict, date: str) -> bytes:
    payload = bytes(capture["payload"])
    original = capture.get("original")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": _record_type(capture),
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture["url"], _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    if not original:
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URI_PUNCTUATION),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original["page_id"],
    }
    return format_record(fields | revisit_fields, http_header)


def _record_type(capture: dict) -> str:
    return "revisit" if capture.get("original") else "response"


def _record_id(page: dict, digest: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by any task."""
    name = f"{page['url']} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _write_archives(
    frames: Iterator[tuple[dict, bytes]],
    folder: str,
    dictionary: bytes,
    archive_bytes: int,
) -> Iterator[dict]:
    """Write frames to archives, rolling over at `archive_bytes`; yield an index row per frame."""
    file_system, location = _resolve_archive_folder(folder)
    for first in frames:
        file_system.create_dir(location)
        name = f"{uuid.uuid4().hex}.warc.zst"
        with file_system.open_output_stream(
            f"{location}/{name}", None, 1 << 20
        ) as archive:
            offset = archive.write(build_dictionary_frame(dictionary))
            for capture, frame in chain([first], frames):
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": archive.write(frame),
                }
                yield {
                    "page_id": capture["page_id"],
                    "record_type": _record_type(capture),
                } | entry
                offset += len(frame)
                if offset >= archive_bytes:
                    break


def _read_archive(folder: str, name: str, expected_records: int) -> Iterator[dict]:
    file_system, location = _resolve_archive_folder(folder)
    num_records = 0
    with file_system.open_input_stream(f"{location}/{name}", None) as archive:
        for fields, block in read_records(archive):
            num_records += 1
            yield _parse_page_record(fields, block)
    if num_records != expected_records:
        raise ValueError(
            f"{name} has {num_records} records, but the index lists {expected_records}"
        )


def _parse_page_record(fields: dict[str, str], block: bytes) -> dict:
    message = io.BytesIO(block)
    http_fields = parse_header(message)[1]
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    payload = message.read() if fields["warc-type"] == "response" else None
    if payload is not None and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (fields.get(name) for name in ("page-id", "refers-to-page-id"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_fields["content-length"]),
        "payload_digest": digest.hex(),
        "payload": payload,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += 1024 + len(row.get("payload") or b"")
        if size >= ARROW_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _resolve_archive_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path of the archive directory.

    `folder` is an absolute path or a URI, which may use Hadoop's `s3a` or `s3n` scheme.
    """
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", f"{folder}/archives"))


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
