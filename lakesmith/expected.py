"""Reference SQL queries for validating job output against another engine."""

from importlib.resources import files


def load_expected_sql(package: str, name: str) -> str:
    """Load a package's DuckDB query `sql/<name>.sql`, which reads views named after the inputs."""
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
