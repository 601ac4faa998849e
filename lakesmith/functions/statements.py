"""Regex helpers for inspecting logged SQL statements without parsing them."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_extract_all

# Matches layer.namespace.table. Uses a lookbehind instead of \b, which in Java also treats
# non-ASCII letters as word characters.
TABLE_NAME_PATTERN = r"(?<!\w)(?:bronze|silver|gold)\.\w+\.\w+"

# Matches the prefix of statements that write to the first table they reference.
WRITE_STATEMENT_PATTERN = r"^ *(?:create table|insert into|merge into)"


def extract_table_names(lowercase_sql: Column) -> Column:
    """Extract all qualified table names from a lowercase statement, in order of appearance."""
    return regexp_extract_all(lowercase_sql, lit(TABLE_NAME_PATTERN), 0)


def words(text: Column) -> Column:
    """Extract all tokens consisting of ASCII letters, digits and underscores."""
    return regexp_extract_all(text, lit(r"\w+"), 0)


def is_write_statement(lowercase_sql: Column) -> Column:
    """Check whether a lowercase statement is a CREATE TABLE, INSERT INTO or MERGE INTO."""
    return lowercase_sql.rlike(WRITE_STATEMENT_PATTERN)


def extract_first_bronze_table(statement: Column | str, namespace: str) -> Column:
    """Extract the unqualified name of the first Bronze table in `namespace`, or null if none."""
    table_name = regexp_extract(statement, rf"bronze\.{re.escape(namespace)}\.(\w+)", 1)
    return nullif(table_name, lit(""))
