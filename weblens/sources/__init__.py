"""Reading raw inputs and writing report files."""

from weblens.sources.files import (
    delete_path,
    fresh_path,
    path_exists,
    rename_path,
    work_root,
)
from weblens.sources.lines import (
    load_table,
    read_log_lines,
    read_lookup_lines,
    scan_host_country,
)
from weblens.sources.tsv import (
    read_lines_in_order,
    read_report,
    report_lines,
    write_report,
)

__all__ = [
    "delete_path",
    "fresh_path",
    "load_table",
    "path_exists",
    "read_lines_in_order",
    "read_log_lines",
    "read_lookup_lines",
    "read_report",
    "rename_path",
    "report_lines",
    "scan_host_country",
    "work_root",
    "write_report",
]
