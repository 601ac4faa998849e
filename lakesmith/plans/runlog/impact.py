"""Impact analysis: downstream table lineage and statements broken by column renames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    lower,
    pmod,
)

from lakesmith.functions.statements import (
    extract_table_names,
    words,
    is_write_statement,
)
from lakesmith.operators.joins import lookup_join
from lakesmith.operators.reachability import find_shortest_paths
from lakesmith.plans.catalog.listings import read_named_tables
from lakesmith.plans.runlog.log import has_failed, has_finished, read_log
from lakesmith.scratch import materialize
from lakesmith.sources.parquet import read_table

_STATEMENT_COLUMNS = ["query_id", "source_tag", "run_state", "created"]
_NAME_HASH_BUCKETS = 1 << 16


def table_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair each table with its direct and transitive downstream tables and the minimum `hops`.

    In a finished write statement, the first table referenced is the target and the rest are sources.
    """
    query_text = lower("query_text")
    edges = (
        read_log(spark, source_dir)
        .filter(has_finished() & is_write_statement(query_text))
        .select(extract_table_names(query_text).alias("names"))
        .select(explode("names").alias("upstream"), get("names", 0).alias("downstream"))
    )
    return find_shortest_paths(edges)


def find_former_column_names(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Return `table_id`, lowercase `tbl` and each `former_name` that no longer resolves.

    A former name once belonged to one of the table's current fields and is now used by none.
    """
    current_schemas = tables.select(
        "table_id", lower("tbl").alias("tbl"), col("schema_no").alias("current_no")
    )
    column_history = lookup_join(
        columns.select(
            "table_id",
            "schema_no",
            "field_no",
            lower("column_name").alias("former_name"),
        ),
        current_schemas,
        "table_id",
    )
    # Deduplicate across schema versions to one row per field and name.
    field_names = materialize(
        column_history.filter(col("schema_no") <= col("current_no"))
        .groupBy("table_id", "tbl", "field_no", "former_name")
        .agg(bool_or(col("schema_no") == col("current_no")).alias("is_current"))
    )
    current_names = field_names.filter("is_current")
    old_names = field_names.filter(~col("is_current"))
    renamed_fields = lookup_join(
        old_names, current_names, ["table_id", "field_no"], "left_semi"
    )
    return (
        renamed_fields.select("table_id", "tbl", "former_name")
        .distinct()
        .join(current_names, ["table_id", "former_name"], "left_anti")
    )


def find_candidate_references(log: DataFrame, former_names: DataFrame) -> DataFrame:
    """Pair each statement with every `tbl` it references and every candidate `former_name` token.

    Former names are hashed into a fixed number of buckets, which filter out nearly all other tokens
    map-side. Query text is therefore never shuffled, regardless of the number of former names.
    """

    def hash_bucket(token: Column | str) -> Column:
        return pmod(F.hash(token), lit(_NAME_HASH_BUCKETS))

    name_buckets = [
        bucket
        for (bucket,) in former_names.select(hash_bucket("former_name"))
        .distinct()
        .collect()
    ]
    query_text = lower("query_text")
    candidates = F.filter(
        words(query_text), lambda token: hash_bucket(token).isin(name_buckets)
    )
    return (
        log.select(
            *_STATEMENT_COLUMNS,
            extract_table_names(query_text).alias("tables"),
            candidates.alias("words")
        )
        .select(
            *_STATEMENT_COLUMNS,
            "tables",
            explode(array_distinct("words")).alias("former_name")
        )
        .select(
            *_STATEMENT_COLUMNS,
            "former_name",
            explode(array_distinct("tables")).alias("tbl")
        )
    )


def rename_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the statements that reference each former column name together with its table."""
    columns = read_table(spark, source_dir, "lake_columns")
    former_names = materialize(
        find_former_column_names(read_named_tables(spark, source_dir), columns)
    )
    candidates = materialize(
        find_candidate_references(read_log(spark, source_dir), former_names)
    )
    references = lookup_join(candidates, former_names, ["tbl", "former_name"])
    key_columns = ["table_id", "former_name"]
    usage = (
        references.select(*key_columns, *_STATEMENT_COLUMNS)
        .distinct()
        .groupBy(*key_columns)
        .agg(
            count("*").alias("statements"),
            count_if(has_failed()).alias("failed"),
            count_distinct("source_tag").alias("callers"),
            F.max("created").alias("last_used"),
        )
    )
    count_columns = ["statements", "failed", "callers"]
    return (
        former_names.select(*key_columns)
        .join(usage, key_columns, "left")
        .fillna(0, count_columns)
    )
