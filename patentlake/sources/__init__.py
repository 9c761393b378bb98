"""Reading source tables, zipped TSV ingest, the TSV output dialect and output storage."""

from patentlake.sources.tables import (
    POSITIONED_TABLES,
    SOURCE_COLUMNS,
    SOURCE_TABLES,
    Sources,
    read_table,
)

__all__ = ["POSITIONED_TABLES", "SOURCE_COLUMNS", "SOURCE_TABLES", "Sources", "read_table"]
