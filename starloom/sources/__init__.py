"""Readers for raw files and tables."""

from starloom.sources.files import (
    read_csv_files, read_csv_named, read_csv_with_dictionary, read_json_tree, read_period,
    read_table,
)

__all__ = ["read_csv_files", "read_csv_named", "read_csv_with_dictionary", "read_json_tree",
           "read_period", "read_table"]
