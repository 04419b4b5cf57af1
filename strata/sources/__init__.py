"""Raw table schemas, readers and bronze audit columns."""

from strata.sources.raw import (
    load_time,
    read_csv,
    read_table,
    source_file_of,
    with_audit_columns,
    write_csv,
)
from strata.sources.schemas import (
    FACT_COLUMNS,
    QUARANTINE_COLUMNS,
    RAW_TABLES,
    SILVER_COLUMNS,
)

__all__ = [
    "FACT_COLUMNS",
    "QUARANTINE_COLUMNS",
    "RAW_TABLES",
    "SILVER_COLUMNS",
    "load_time",
    "read_csv",
    "read_table",
    "source_file_of",
    "with_audit_columns",
    "write_csv",
]
