"""Table writes: DDL, literal rows, append, overwrite, day replacement, export."""

from storeledger.sinks.tables import (
    MissingTable,
    align_by_name,
    append,
    audit,
    checkpoint_root,
    create_table,
    delete_day,
    delete_partition,
    dump_json,
    insert_rows,
    insert_select,
    overwrite,
    read_declared,
    replace_days,
    replace_partitions,
    require_table,
    staged,
)

__all__ = [
    "MissingTable",
    "align_by_name",
    "append",
    "audit",
    "checkpoint_root",
    "create_table",
    "delete_day",
    "delete_partition",
    "dump_json",
    "insert_rows",
    "insert_select",
    "overwrite",
    "read_declared",
    "replace_days",
    "replace_partitions",
    "require_table",
    "staged",
]
