"""Character shingling for lines: MinHash LSH bands, exact Jaccard similarity and overlap bounds."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_union,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    count,
    encode,
    explode,
    explode_outer,
    flatten,
    greatest,
    least,
    left,
    length,
    lit,
    octet_length,
    pmod,
    right,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

BITMAP_COLUMNS = [f"bits_{word}" for word in range(16)]

# Lines are shingled in UTF-32, whose fixed width allows constant-time character indexing.
_CHARACTER_BYTES = 4
# With this many hashes per signature bin, fewer than 2% of the bins stay empty.
_HASHES_PER_BIN = 4
# A shingle's hash is split into an arrival time, a row selector and a band selector.
_TIME_BITS, _CHOICE_BITS = 40, 12
# Bit layout of a rank, from high to low: row, seed, arrival time.
_ROW_SHIFT = 54
# Shingle arrays are built from blocks of this size, small enough for generated code to be compiled.
_BLOCK_SHINGLES = 32


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Jaccard threshold and MinHash LSH parameters for finding near-duplicate lines.

    Lines with similarity s become candidates with probability about 1 - (1 - s^band_rows)^bands.
    With the defaults, that is 99.5% at the threshold and 99.998% at 0.9.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    band_rows: int = 4

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.shingle_chars > 0):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and shingles not empty"
            )
        if not (0 < self.bands <= 128 and 0 < self.band_rows <= 32):
            raise ValueError("a signature has 1 to 128 bands of 1 to 32 rows")

    @property
    def hashes(self) -> int:
        """The number of shingle hashes needed to fill a signature."""
        return _HASHES_PER_BIN * self.bands * self.band_rows

    def least_shared(self, total_size: Column) -> Column:
        """Return the minimum overlap for two sets of combined `total_size`, with rounding tolerance."""
        return total_size * (self.threshold / (1 + self.threshold)) - 1e-6


def compute_lsh_buckets(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Compute the `bucket` of every `line` in each band of the MinHash signature of its `content`.

    For each seed 0, 1, ..., a shingle is hashed to one signature bin and an arrival time in
    [seed, seed + 1), and every bin keeps its earliest shingle (Dahlgaard, Knudsen and Thorup, "Fast
    similarity sketching", 2017). Arrivals after nearly all bins are expected to be full are skipped,
    so the number of comparisons is roughly independent of line length.
    """
    num_bands = config.bands
    rows_per_band = config.band_rows
    characters, seed, hash_value, cutoff = map(
        col, ("characters", "seed", "value", "until")
    )
    seeds_needed = config.hashes / col("distinct")
    seeds = sequence(lit(0), shiftright(cutoff - 1, _TIME_BITS))
    arrival_time = shiftleft(seed, _TIME_BITS).bitwiseOR(
        shiftrightunsigned(hash_value, 64 - _TIME_BITS)
    )
    band = hash_value.bitwiseAND(2**_CHOICE_BITS - 1) % num_bands
    row = (
        shiftright(hash_value, _CHOICE_BITS).bitwiseAND(2**_CHOICE_BITS - 1)
        % rows_per_band
    )
    # XOR with the row index ranks that row's own shingles first. An empty bin therefore falls back
    # to a shingle from another row of its band (densification).
    rank = shiftleft(row, _ROW_SHIFT).bitwiseOR(arrival_time)
    min_hashes = [
        F.min(col("rank").bitwiseXOR(row_index << _ROW_SHIFT))
        for row_index in range(rows_per_band)
    ]
    return (
        _with_distinct_shingle_count(
            lines.select("line", "content", _encode_utf32("content")), config
        )
        .withColumn("until", greatest(ceil(seeds_needed * 2**_TIME_BITS), lit(1)))
        .select("line", cutoff, seeds.alias("seeds"), characters)
        .withColumn("start", explode(_shingle_starts(characters, config)))
        .withColumn("shingle", _hash_shingle(characters, col("start"), config))
        # Explode seeds last so that the filter is not pushed down and each shingle is extracted once.
        .withColumn("seed", explode_outer("seeds"))
        .withColumn("value", xxhash64(col("shingle").bitwiseXOR(seed)))
        .filter(arrival_time < cutoff)
        .select("line", band.alias("band"), rank.alias("rank"))
        .groupBy("line", "band")
        .agg(xxhash64("band", *min_hashes).alias("bucket"))
        .drop("band")
    )


def filter_similar_pairs(
    endpoints: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return the line pairs (`a`, `b`) whose Jaccard similarity meets the threshold.

    `endpoints` has two rows per pair, one for each `line` with its `content`.
    """
    side_conditions = {f"in_{side}": col("line") == col(side) for side in "ab"}
    pair_shingles = _build_shingle_lists(endpoints, ["a", "b"], side_conditions, config)
    # `array_union` preserves order, so the elements after the sentinel occur only in the second array.
    # A hash collision with the sentinel is no more likely than one between two shingles.
    sentinel = lit(0).cast("long")
    merged = col("merged")
    union = array_union(concat("in_a", array(sentinel)), "in_b")
    num_only_in_b = size(merged) - array_position(merged, sentinel)

    def meets_threshold(b_shingles: Column) -> Column:
        return (size(b_shingles) - num_only_in_b) / (
            size(merged) - 1
        ) >= config.threshold

    return (
        pair_shingles.withColumn("merged", _optimizer_barrier(union))
        # Duplicates can only inflate the overlap, so pairs failing the first check skip `array_distinct`.
        .filter(
            meets_threshold(col("in_b")) & meets_threshold(array_distinct("in_b"))
        ).select("a", "b")
    )


def compute_bitmaps(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Compute each line's distinct shingle count (`size`) and XOR bitmap (`BITMAP_COLUMNS`)."""
    word_index = pmod(shiftright("shingle", 6), lit(len(BITMAP_COLUMNS)))
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    bitmap_words = (
        bit_xor(when(col("word") == index, col("bits")).otherwise(0)).alias(name)
        for index, name in enumerate(BITMAP_COLUMNS)
    )
    return (
        _build_shingle_lists(lines, ["line"], {"shingles": lit(True)}, config)
        .select("line", explode_outer(array_distinct("shingles")).alias("shingle"))
        # Aggregate by bitmap word first, to avoid testing each shingle against every word.
        .groupBy("line", word_index.alias("word"))
        .agg(count("*").alias("size"), bit_xor(bit_mask).alias("bits"))
        .groupBy("line")
        .agg(F.sum("size").alias("size"), *bitmap_words)
    )


def may_be_similar(other: Column, config: LineSimilarityConfig) -> Column:
    """Check whether a `compute_bitmaps` row may be similar to `other`, a struct of such a row.

    There are no false negatives: each differing bit implies a shingle that only one line contains.
    """
    bit_diffs = (
        bit_count(col(name).bitwiseXOR(other[name])) for name in BITMAP_COLUMNS
    )
    min_symmetric_diff = greatest(
        reduce(add, bit_diffs), F.abs(col("size") - other["size"])
    )
    total_size = col("size") + other["size"]
    return (total_size - min_symmetric_diff) / 2 >= config.least_shared(total_size)


def _with_distinct_shingle_count(
    lines: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Add `distinct`, a conservative estimate of each line's distinct shingle count.

    If a line has a repeated shingle at its midpoint or near its end, the estimate is set low enough
    that none of its shingles are skipped.
    """
    content = col("content")
    overlap = config.shingle_chars - 1
    num_chars = (length("characters") / _CHARACTER_BYTES).cast("int")
    num_shingles = greatest(num_chars - overlap, lit(1))

    def get_prefix(fraction: float) -> Column:
        end = ceil(num_shingles * fraction).cast("int") + overlap
        char_prefix = left(content, end).cast("binary")
        # ASCII fast path: slice by byte offset instead of scanning characters.
        byte_prefix = content.cast("binary").substr(lit(1), end)
        return when(octet_length(content) == num_chars, byte_prefix).otherwise(
            char_prefix
        )

    prefixes = {"to_middle": get_prefix(1 / 2), "to_near_end": get_prefix(5 / 6)}
    is_repetitive = reduce(
        or_, (_ends_in_repeat(col(name), config) for name in prefixes)
    )
    capped_count = when((num_shingles > config.hashes) & is_repetitive, config.hashes)
    return lines.withColumns(prefixes).withColumn(
        "distinct", capped_count.otherwise(num_shingles)
    )


def _ends_in_repeat(utf8: Column, config: LineSimilarityConfig) -> Column:
    """Check whether the last shingle in `utf8` also occurs earlier in it."""
    max_bytes = config.shingle_chars * _CHARACTER_BYTES
    last_shingle = right(
        utf8.substr(-max_bytes, max_bytes).cast("string"), lit(config.shingle_chars)
    )
    return utf8.substr(lit(1), length(utf8) - 1).cast("string").contains(last_shingle)


def _build_shingle_lists(
    lines: DataFrame,
    group_keys: list[str],
    conditions: Mapping[str, Column],
    config: LineSimilarityConfig,
) -> DataFrame:
    """Collect shingle hashes of `content` by `group_keys`, into one array per named row condition.

    The arrays may contain duplicates. Shingles are hashed one block per row and then collected,
    because Spark generates code for row expressions but interprets higher-order array functions.
    """
    characters, start, last_start = map(col, ("characters", "start", "last"))
    offsets = (
        least(start + index * _CHARACTER_BYTES, last_start)
        for index in range(_BLOCK_SHINGLES)
    )
    block = array(*(_hash_shingle(characters, offset, config) for offset in offsets))
    agg_exprs = (
        flatten(collect_list(when(condition, col("block")))).alias(name)
        for name, condition in conditions.items()
    )
    return (
        # Repartition the text first to avoid shuffling its hashes, which are up to 8x the size.
        lines.repartition(*group_keys)
        # The aggregation sorts the blocks, which is fast on presorted input.
        .sortWithinPartitions(*group_keys)
        .withColumn("characters", _encode_utf32("content"))
        .withColumn("last", _last_shingle_start(characters, config))
        .withColumn(
            "start", explode(_shingle_starts(characters, config, _BLOCK_SHINGLES))
        )
        .withColumn("block", _optimizer_barrier(block))
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )


def _optimizer_barrier(expr: Column) -> Column:
    """Wrap `expr` in a generator so that the optimizer does not inline it at every reference."""
    return explode_outer(array(expr))


def _encode_utf32(content_col: str) -> Column:
    return encode(col(content_col), "UTF-32").alias("characters")


def _last_shingle_start(characters: Column, config: LineSimilarityConfig) -> Column:
    last_start = length(characters) - config.shingle_chars * _CHARACTER_BYTES + 1
    return greatest(last_start, lit(1))


def _shingle_starts(
    characters: Column, config: LineSimilarityConfig, step: int = 1
) -> Column:
    return sequence(
        lit(1), _last_shingle_start(characters, config), lit(step * _CHARACTER_BYTES)
    )


def _hash_shingle(
    characters: Column, start: Column, config: LineSimilarityConfig
) -> Column:
    return xxhash64(
        characters.substr(start, lit(config.shingle_chars * _CHARACTER_BYTES))
    )
