"""Sample-based estimate: write a sample with each codec and extrapolate size and write time.

Compression ratio depends on adjacent rows and on file size, so the sample is drawn in contiguous
runs and written to files as close to full size as possible. The savings from larger files and the
fixed overhead per write are measured separately.
"""

import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, spark_partition_id

from lakesmith.concurrency import run_concurrently
from lakesmith.functions.sizes import MIB
from lakesmith.plans.medallion.bronze import with_provenance
from lakesmith.plans.runlog.trials import CODECS
from lakesmith.scratch import materialize, new_scratch_path
from lakesmith.sources.literals import literal_rows
from lakesmith.sources.orders import read_for_loading
from lakesmith.tables.folders import Folder
from lakesmith.tables.table import DEFAULT_CODEC

RUNS_PER_FILE = 10

# Codecs whose output size is within this fraction of the smallest are treated as tied on size.
SIZE_TOLERANCE = 0.1

# Timings are noisy, so only switch for speed if the current codec is slower by this factor.
SLOWDOWN_THRESHOLD = 1.3

_RESULT_SCHEMA = """
    codec string, rows_cnt bigint, sample_rows bigint, est_bytes bigint, est_bronze_mb double,
    est_write_sec double, recommended boolean"""


@dataclass(frozen=True)
class Sample:
    """A table sample, with the row and file counts that a full load would write."""

    rows: DataFrame
    sample_rows: int
    total_rows: int
    total_files: int

    @property
    def scale(self) -> float:
        """Ratio of total rows to sampled rows."""
        return self.total_rows / self.sample_rows if self.sample_rows else 1.0

    @property
    def tasks(self) -> int:
        """Number of write tasks: one per full-size file the sample can fill, and at least one."""
        return max(1, int(self.total_files / self.scale))


class WriteStats(NamedTuple):
    """Output size and duration of a single write."""

    bytes: int
    seconds: float


def draw_sample(rows: DataFrame, fraction: float, seed: int = 0) -> Sample:
    """Sample `fraction` of a Parquet table as contiguous runs spaced evenly across its files."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    partition_counts = (
        rows.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_rows, total_files = partition_counts.agg(F.sum("count"), count("*")).first()
    total_rows = total_rows or 0
    total_files = total_files or 1

    runs_per_row = RUNS_PER_FILE * len(rows.inputFiles()) / max(1, total_rows)
    phase_offset = F.hash(col("_metadata.file_name"), lit(seed)) / 2**32
    phase = pmod(col("_metadata.row_index") * runs_per_row - phase_offset, lit(1.0))
    sample_df = materialize(rows.filter(phase < fraction))
    return Sample(sample_df, sample_df.count(), total_rows, total_files)


def estimate_loads(
    sample: Sample, codecs: Sequence[str]
) -> dict[str, tuple[int, float]]:
    """Estimate the bytes and seconds per codec for a full Bronze load of the sampled table.

    Writes run sequentially. The first pass uses half-size files and its timings are ignored: it
    warms up the codecs and shows how much compression improves each time the rows per file double.
    """
    sample_df = with_provenance(sample.rows).coalesce(sample.tasks)
    half_file_rows = math.ceil(sample.sample_rows / sample.tasks / 2)
    half_file_writes = {
        codec: _write(sample_df, codec, half_file_rows) for codec in codecs
    }
    single_row_df = with_provenance(materialize(sample.rows.limit(1)))
    fixed_seconds = min(_write(single_row_df, codec).seconds for codec in codecs)
    cores = sample_df.sparkSession.sparkContext.defaultParallelism
    parallel_speedup = min(cores, sample.total_files) / min(cores, sample.tasks)
    file_size_doublings = math.log2(sample.scale * sample.tasks / sample.total_files)

    estimates = {}
    for codec, half_file_stats in half_file_writes.items():
        full_file_stats = _write(sample_df, codec)
        size_correction = (
            min(1, full_file_stats.bytes / half_file_stats.bytes) ** file_size_doublings
        )
        variable_seconds = max(0, full_file_stats.seconds - fixed_seconds)
        estimates[codec] = (
            int(full_file_stats.bytes * size_correction * sample.scale),
            fixed_seconds + variable_seconds * sample.scale / parallel_speedup,
        )
    return estimates


def recommend_codec(
    sizes: Mapping[str, int], write_times: Mapping[str, float], in_use: str
) -> str:
    """Pick the fastest codec within the size tolerance, keeping `in_use` unless clearly slower."""
    size_limit = min(sizes.values()) * (1 + SIZE_TOLERANCE)

    def get_adjusted_time(codec: str) -> float:
        return write_times[codec] / (
            SLOWDOWN_THRESHOLD if codec.lower() == in_use.lower() else 1
        )

    return min(
        (codec for codec, size in sizes.items() if size <= size_limit),
        key=get_adjusted_time,
    )


def codec_size_estimate(
    spark: SparkSession,
    source_dir: str,
    codecs: Sequence[str] = CODECS,
    fraction: float = 0.1,
    in_use: str = DEFAULT_CODEC,
    seed: int = 0,
) -> DataFrame:
    """Estimate Bronze's size and write time for each codec from a sample, and recommend one."""
    source = read_for_loading(spark, source_dir)
    sampling_tasks = [
        partial(draw_sample, df, fraction, seed) for df in source.values()
    ]
    samples = run_concurrently(spark, *sampling_tasks)
    sizes = dict.fromkeys(codecs, 0)
    write_times = dict.fromkeys(codecs, 0.0)
    # Process the largest sample first to warm up the writer for the others.
    for sample in sorted(samples, key=lambda sample: -sample.sample_rows):
        for codec, (size, seconds) in estimate_loads(sample, codecs).items():
            sizes[codec] += size
            write_times[codec] += seconds

    recommended_codec = recommend_codec(sizes, write_times, in_use)
    total_rows = sum(sample.total_rows for sample in samples)
    sample_rows = sum(sample.sample_rows for sample in samples)
    results = [
        (
            codec,
            total_rows,
            sample_rows,
            size,
            size / MIB,
            write_times[codec],
            codec == recommended_codec,
        )
        for codec, size in sizes.items()
    ]
    return literal_rows(spark, results, _RESULT_SCHEMA)


def _write(rows: DataFrame, codec: str, rows_per_file: int = 0) -> WriteStats:
    output_path = new_scratch_path(rows.sparkSession, "codec-sample")
    timer_start = time.perf_counter()
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
        output_path, compression=codec.lower()
    )
    elapsed = time.perf_counter() - timer_start
    file_sizes = Folder(rows.sparkSession, output_path).file_sizes(".parquet")
    return WriteStats(sum(file_sizes), elapsed)
