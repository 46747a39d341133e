"""Sources and sinks: landed text files, Parquet layers and JSON reports."""

from adtrail.sources.layers import (
    layer_location,
    new_run_dir,
    newest_version,
    read_layer,
    read_table,
    shared_work_dir,
    write_layer,
    write_report,
    write_version,
)

__all__ = [
    "layer_location",
    "new_run_dir",
    "newest_version",
    "read_layer",
    "read_table",
    "shared_work_dir",
    "write_layer",
    "write_report",
    "write_version",
]
