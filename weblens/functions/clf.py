"""Common and Combined Log Format parsing as Spark column expressions.

A line fits when it reads::

    host SP ident SP user SP [dd/Mon/yyyy:HH:MM:SS zone] SP "method SP url SP protocol" SP status SP bytes

optionally followed by ``SP "referer" SP "agent"``.  The shape is checked with
one regular expression; the fields are then cut out with ``split``, which is
far cheaper than evaluating the expression once per captured group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: English month abbreviations as they appear in log timestamps, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_MONTH = "(?:" + "|".join(MONTHS) + ")"

#: Shape of a Common or Combined Log Format line (trailing carriage return removed).
CLF_PATTERN = (
    r"^[^ ]+ [^ ]+ [^ ]+ "
    r"\[\d{2}/" + _MONTH + r"/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] "
    r"\"[^ ]+ [^ ]+ [^ ]+\" "
    r"\d{3} (?:\d+|-)"
    r"(?: \"[^\"]*\" \"[^\"]*\")?\z"
)

#: A date at the start of the first bracketed part of a line.
BRACKET_DATE_PATTERN = r"^[^\[]*\[(\d{2}/" + _MONTH + r"/\d{4})[^\]]*\]"

_TS_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clf_fields(line: Column | str = "line") -> Column:
    """Struct of parsed fields; every field is NULL and ``ok`` false when the line does not fit.

    Fields: host, ident, auth_user, ts (UTC instant), method, url, protocol,
    status (INT), bytes (BIGINT, NULL for '-'), referer, agent, ok.
    """
    raw = _col(line)
    text = F.when(F.endswith(raw, F.lit("\r")), F.substr(raw, F.lit(1), F.length(raw) - 1)).otherwise(raw)
    t = F.split(text, " ", 11)
    stamp = F.concat(F.substr(F.get(t, 3), F.lit(2)), F.lit(" "), F.substr(F.get(t, 4), F.lit(1), F.lit(5)))
    ts = F.try_to_timestamp(stamp, F.lit(_TS_FORMAT))
    ok = text.rlike(CLF_PATTERN) & ts.isNotNull()
    protocol = F.get(t, 7)
    tail = F.split(F.get(t, 10), '"')
    bytes_text = F.get(t, 9)

    def keep(value: Column) -> Column:
        return F.when(ok, value)

    return F.struct(
        keep(F.get(t, 0)).alias("host"),
        keep(F.get(t, 1)).alias("ident"),
        keep(F.get(t, 2)).alias("auth_user"),
        keep(ts).alias("ts"),
        keep(F.substr(F.get(t, 5), F.lit(2))).alias("method"),
        keep(F.get(t, 6)).alias("url"),
        keep(F.substr(protocol, F.lit(1), F.length(protocol) - 1)).alias("protocol"),
        keep(F.get(t, 8).try_cast("int")).alias("status"),
        keep(F.when(bytes_text != F.lit("-"), bytes_text.try_cast("bigint"))).alias("bytes"),
        keep(F.get(tail, 1)).alias("referer"),
        keep(F.get(tail, 3)).alias("agent"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def request_time(line: Column | str = "line") -> Column:
    """UTC request time of a line that fits the log format, else NULL."""
    return clf_fields(line)["ts"]


def local_bracket_date(line: Column | str = "line") -> Column:
    """The dd/Mon/yyyy date opening the line's first [...] part, in server local time, or NULL."""
    found = F.regexp_extract(_col(line), BRACKET_DATE_PATTERN, 1)
    return F.when(found != F.lit(""), F.try_to_date(found, "dd/MMM/yyyy"))


def file_date(log_file: Column | str = "log_file") -> Column:
    """The YYYYMMDD date after the last '-' of a log file path, endings such as '.gz' left aside, or NULL."""
    return F.try_to_date(F.substring_index(F.substring_index(_col(log_file), "-", -1), ".", 1), "yyyyMMdd")
