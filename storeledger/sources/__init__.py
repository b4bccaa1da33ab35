"""Typed reads of tables and landing folders."""

from storeledger.sources.tables import (
    SchemaMismatch,
    check_each_file,
    check_files,
    check_schema,
    load,
    read_landing,
    read_parquet,
    scan,
    table_path,
)

__all__ = [
    "SchemaMismatch",
    "check_each_file",
    "check_files",
    "check_schema",
    "load",
    "read_landing",
    "read_parquet",
    "scan",
    "table_path",
]
