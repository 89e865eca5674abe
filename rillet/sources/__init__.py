"""Readers: source tables, file trees, databases and raw-line staging."""

from rillet.sources.files import (read_csv_folder, read_csv_typed, read_db_table, read_json_glob,
                                  read_json_tree, read_parquet, read_source_table,
                                  sql_on_views, stage_files)

__all__ = [
     "read_csv_folder", "read_csv_typed", "read_db_table",
    "read_json_glob", "read_json_tree", "read_parquet", "read_source_table",
     "stage_files", "sql_on_views",
]
