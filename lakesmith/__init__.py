"""Bronze, Silver and Gold order tables on PySpark, with versioning, quality checks and reports."""

from lakesmith.session import build_session
from lakesmith.tables.lake import Lake
from lakesmith.tables.table import Table

__all__ = ["Lake", "Table", "build_session"]
