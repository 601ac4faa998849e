"""Quality rules based on per-document statistics and per-host boilerplate detection."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    split,
    trim,
    xxhash64,
)

from lakesmith.llm.documents import (
    KEY,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    annotate,
    select_with_key,
    text_without_lines,
    text_or_empty,
    with_struct_fields,
    word_count,
)
from lakesmith.llm.staging import limit_arrow_batches, salted_join, write_to_scratch

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality and boilerplate detection.

    A document fails the base checks if it has fewer than `min_words`, or more than
    `max_repeat_percent` of its words are in repeated windows. A line is boilerplate for a host if
    it appears in more than `max_line_documents` of the host's documents, or in more than
    `max_line_share` of them and at least `min_line_documents`. A document is flagged `depleted` if
    boilerplate removal leaves it below `min_words` or below `min_remaining_share` of its words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 20
    max_line_share: float = 0.2
    min_line_documents: int = 5
    min_remaining_share: float = 0.25


def apply_quality_rules(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality statistics, boilerplate-free `clean_text` and a `kept` flag to each document.

    The statistics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line), `n_repeat_words` (words in 8-word windows that repeat within the
    text), `n_removed_lines` and `n_removed_words`. A document is kept unless it is `base_failed` or
    `depleted`. `host` is a column, such as `try_parse_url(url, 'HOST')`.

    Lines are compared after normalising case, whitespace and numbers. Documents with identical text
    count once, so duplicate texts and rows never turn their own lines into boilerplate. Blank lines
    and lines exactly at a maximum are retained. A null host is treated as a regular host. A null or
    empty text has all-zero statistics and fails. Other columns pass through, and empty input
    produces empty output.
    """
    limit_arrow_batches(docs.sparkSession)
    host = col(host) if isinstance(host, str) else host
    host = xxhash64(host, host.isNull())
    docs_with_stats = with_struct_fields(
        docs, _compute_word_statistics(text_or_empty())
    ).withColumns(
        {
            "n_symbols": regexp_count(text_or_empty(), lit(SYMBOL_PATTERN)).cast(
                "long"
            ),
            "n_dup_lines": _count_duplicate_lines(text_or_empty()),
        }
    )
    cleaned = annotate(
        docs_with_stats,
        _find_boilerplate_lines(docs, host, rules),
        lambda boilerplate: {
            "n_removed_lines": coalesce(boilerplate["n_lines"], lit(0)),
            "n_removed_words": coalesce(boilerplate["n_words"], lit(0)),
            "clean_text": text_without_lines(boilerplate["line_numbers"]),
        },
        host=host,
    )
    n_words = col("n_words")
    n_removed = col("n_removed_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    min_remaining_words = greatest(
        lit(rules.min_words), n_words * rules.min_remaining_share
    )
    depleted = (n_removed > 0) & (n_words - n_removed < min_remaining_words)
    return cleaned.withColumns(
        {
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )


def _find_boilerplate_lines(
    docs: DataFrame, host: Column, rules: QualityRules
) -> DataFrame:
    """Return boilerplate line numbers, line count and word count for each affected document."""
    content = col("content")
    normalised = regexp_replace(lower(content), r"\p{Nd}+", "0")
    normalised = trim(regexp_replace(normalised, f"{WHITESPACE_PATTERN}+", " "))
    texts = select_with_key(docs, host=host, text=text_or_empty())
    lines = write_to_scratch(
        texts.select(
            *KEY, "host", posexplode(split("text", "\n")).alias("number", "content")
        )
        .filter(content.rlike(WORD_PATTERN))
        .select(
            *KEY,
            "host",
            "number",
            xxhash64("host", normalised).alias("line"),
            word_count(content).alias("n_words"),
        )
    )
    document_count = col("documents")
    candidate_lines = write_to_scratch(
        lines.groupBy("host", "line")
        .agg(count_distinct("variant").alias("documents"), count("*").alias("count"))
        .filter(
            document_count
            >= min(rules.min_line_documents, rules.max_line_documents + 1)
        )
    )
    host_counts = lines.groupBy("host").agg(
        count_distinct("variant").alias("host_documents")
    )
    threshold = least(
        lit(rules.max_line_documents), col("host_documents") * rules.max_line_share
    )
    boilerplate = write_to_scratch(
        salted_join(candidate_lines, host_counts, "host", spread_by=["line"])
        .filter(document_count > threshold)
        .select("line", "count")
    )
    return write_to_scratch(
        salted_join(
            lines, boilerplate, "line", "left_semi", spread_by=KEY, counts=boilerplate
        )
        .distinct()
        .groupBy(*KEY, "host")
        .agg(
            collect_list("number").alias("line_numbers"),
            count("*").alias("n_lines"),
            F.sum("n_words").alias("n_words"),
        )
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return (size(lines) - size(array_distinct(lines))).cast("long")


def _compute_word_statistics(text: Column) -> Column:
    field_names = ["n_words", "word_chars", "n_repeat_words"]

    @arrow_udf(", ".join(f"{name} long" for name in field_names))
    def compute_stats_udf(texts: pa.Array) -> pa.Array:
        words_per_text = (text.as_py().split() for text in texts)
        rows = [
            (len(words), len(b"".join(words).decode()), _count_words_in_repeats(words))
            for words in words_per_text
        ]
        return pa.array(rows, pa.struct([(name, pa.int64()) for name in field_names]))

    # If deterministic, the UDF would run twice: for a filter on the flags and for the projection.
    return compute_stats_udf.asNondeterministic()(text.cast("binary"))


def _count_words_in_repeats(words: list[bytes]) -> int:
    windows = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW_WORDS))))
    window_counts = Counter(windows)
    if len(window_counts) == len(windows):
        return 0
    is_repeated = [window_counts[window] > 1 for window in windows]
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW_WORDS))))
