"""Column expressions shared by every operator."""

from weblens.functions.logline import (
    ascii_lower,
    is_blank_line,
    log_host,
    log_tokens,
    log_url,
)
from weblens.functions.lookup import (
    CONTROL_AND_SPACE,
    drop_bom,
    lookup_fields,
    strip_control,
)
from weblens.functions.clf import (
    MONTHS,
    clf_fields,
    file_date,
    local_bracket_date,
    request_time,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "MONTHS",
    "ascii_lower",
    "clf_fields",
    "drop_bom",
    "file_date",
    "is_blank_line",
    "local_bracket_date",
    "log_host",
    "log_tokens",
    "log_url",
    "lookup_fields",
    "request_time",
    "strip_control",
]
