"""Document keys, and helpers for joining per-document results back onto document rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    regexp_count,
    row_number,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

# Words are delimited by ASCII whitespace only, matching `bytes.split()`.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The two numeric columns that identify a document and define its sort order.
KEY = ["doc", "variant"]
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def has_word(text: Column) -> Column:
    """Check whether `text` contains non-whitespace, using its first character as a fast path."""
    return (F.ascii(text) > ord(" ")) | text.rlike(WORD_PATTERN)


def word_count(text: Column) -> Column:
    """Count the words in `text`."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def document_key() -> dict[str, Column]:
    """Return non-null expressions for `KEY`: the document id and text hash."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return {"doc": doc_id, "variant": xxhash64(text_or_empty())}


def select_with_key(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select only the document key and `columns`, avoiding name collisions with other columns."""
    return docs.select(
        *(expr.alias(name) for name, expr in (document_key() | columns).items())
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` to `df` as a top-level column."""
    temp_name = _unused_column_name(df)
    with_struct = df.withColumn(temp_name, struct_col)
    field_columns = {
        field: col(temp_name)[field]
        for field in with_struct.schema[temp_name].dataType.names
    }
    return with_struct.withColumns(field_columns).drop(temp_name)


def annotate(
    docs: DataFrame,
    findings: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
    *,
    once: bool = False,
    **further_key: Column,
) -> DataFrame:
    """Join `findings` to `docs` on the document key and `further_key`, and add derived columns.

    `columns` receives the matching `findings` row as a struct (null for unmatched documents) and
    returns the columns to add. If `once` is set, `docs` is first deduplicated on the join key,
    breaking ties deterministically by row values.
    """
    temp_name = _unused_column_name(docs)
    key_exprs = document_key() | further_key
    join_keys = [temp_name + name for name in key_exprs]
    # Compute the key before the join so that the text is shuffled only if it is used downstream.
    keyed_docs = docs.withColumns(dict(zip(join_keys, key_exprs.values())))
    if once:
        dedup_window = Window.partitionBy(*join_keys).orderBy(
            to_json(struct("*").dropFields("text"))
        )
        keyed_docs = keyed_docs.withColumn(temp_name, row_number().over(dedup_window))
        keyed_docs = keyed_docs.filter(col(temp_name) == 1).drop(temp_name)
    join_conditions = [
        col(temp_name + name) == col(temp_name)[name] for name in key_exprs
    ]
    joined = keyed_docs.join(
        findings.select(struct("*").alias(temp_name)), join_conditions, how
    )
    return joined.withColumns(dict(columns(col(temp_name)))).drop(temp_name, *join_keys)


def text_without_lines(line_numbers: Column) -> Column:
    """Remove the lines at zero-based `line_numbers` from `text`. A null or empty array is a no-op."""

    def remove_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    # Bind the array to a lambda argument so that the text is split once, not once per line.
    filtered_text = transform(array(split("text", "\n")), remove_lines)[0]
    return when(size(line_numbers) > 0, filtered_text).otherwise(col("text"))


def _unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))
