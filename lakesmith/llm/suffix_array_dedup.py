"""Suffix-array deduplication of byte substrings that occur in an earlier document.

A suffix array is built for each reference shard (see `passages`) by bucket-pointer refinement.
Suffixes with a common prefix are adjacent in it, and all but the first document's are duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakesmith.llm.arrays import concat_ranges, is_run_start
from lakesmith.llm.documents import text_or_empty
from lakesmith.llm.passages import Matches, find_passages
from lakesmith.llm.suffix_array import (
    compute_q_grams,
    shares_prefix_with_previous,
    build_suffix_array,
)
from lakesmith.llm.windows import ByteWindows


def dedup_byte_strings(
    docs: DataFrame, min_bytes: int = 50, *, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a `min_bytes` substring that occurs in an earlier document.

    Texts are treated as UTF-8. Substrings never span documents and are matched against the original
    input. Adds `n_bytes`, `n_removed`, `removed_spans` (maximal byte ranges) and `kept_bytes`,
    which may contain partial characters. Substrings repeated only within one document are kept.

    Texts shorter than `min_bytes` are unchanged, and null texts become empty. Null ids sort last,
    and texts with the same id are ordered by hash. Duplicate rows count as one document: they are
    not deduplicated against each other and get the same result. Other columns pass through, and
    empty input returns no rows.
    """
    windows = ByteWindows(min_bytes)
    passages = find_passages(
        docs, windows, within_documents=False, shard_bytes=shard_bytes
    )
    spans = passages.repeats_by_shard(
        lambda shard: _find_repeated_spans(shard, min_bytes)
    )
    deduplicated = passages.remove(docs, spans, into="kept_bytes")
    return deduplicated.withColumn("n_bytes", windows.unit_count(text_or_empty()))


def _find_repeated_spans(shard: pa.Table, min_bytes: int) -> Matches:
    """Find runs of windows in a shard's passages that also occur in an earlier document's."""
    sizes = shard["size"].to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    offset = concat_ranges(np.zeros_like(sizes), sizes)
    q_grams = compute_q_grams(b"".join(shard["content"].to_numpy()))
    suffixes = build_suffix_array(q_grams, min_bytes)
    windows = suffixes[(offset + min_bytes <= sizes[row])[suffixes]]

    is_doc_start = is_run_start(shard["doc"].to_numpy()) | is_run_start(
        shard["variant"].to_numpy()
    )
    doc_rank = np.cumsum(is_doc_start)[row[windows]]
    is_group_start = ~shares_prefix_with_previous(q_grams, windows, min_bytes)
    min_doc_rank = np.minimum.reduceat(doc_rank, np.flatnonzero(is_group_start))
    duplicates = np.sort(
        windows[doc_rank > min_doc_rank[np.cumsum(is_group_start) - 1]]
    )

    is_span_start = is_run_start(
        duplicates - np.arange(len(duplicates))
    ) | is_run_start(row[duplicates])
    first_windows = duplicates[is_span_start]
    last_windows = duplicates[np.roll(is_span_start, -1)]
    return row[first_windows], offset[first_windows], offset[last_windows] + min_bytes
