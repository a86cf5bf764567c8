"""Table readers, file sources and file sinks."""

from fathom.sources.files import (
    append_snapshot,
    clean_column_names,
    export_partitioned,
    extract_window,
    newer_files,
    rows_in_window,
    scan_csv,
    scan_json_documents,
    scan_jsonl_allowlist,
    stack_dated_copies,
    union_dated_shards,
    with_file_load_time,
)
from fathom.sources.tables import SCHEMAS, read_table, table_path

__all__ = [
    "SCHEMAS", "append_snapshot", "clean_column_names", "export_partitioned", "extract_window", "newer_files",
    "read_table", "rows_in_window", "scan_csv", "scan_json_documents", "scan_jsonl_allowlist", "stack_dated_copies",
    "table_path", "union_dated_shards", "with_file_load_time",
]
