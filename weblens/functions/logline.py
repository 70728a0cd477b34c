"""Tokenising raw access-log lines.

A log line is split at every single space after its trailing spaces are
removed.  Token 0 is the client host and token 6 the request target (query
string included).  A doubled space yields an empty token and shifts the rest;
a line with fewer than seven tokens has no URL.  All expressions are built-in
Spark functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_tokens(line: Column | str = "line") -> Column:
    """The first seven tokens of a line plus the unsplit remainder.

    ``split`` with a limit of 8 stops after the seventh separator, so long
    referer and user-agent tails are never broken into pieces.
    """
    return F.split(F.rtrim(_col(line)), " ", 8)


def log_host(line: Column | str = "line") -> Column:
    """Token 0: everything before the first space (empty for blank lines)."""
    return F.substring_index(_col(line), " ", 1)


def log_url(line: Column | str = "line") -> Column:
    """Token 6, or NULL when the line has fewer than seven tokens."""
    return F.get(log_tokens(line), 6)


def is_blank_line(line: Column | str = "line") -> Column:
    """True for an empty line or a line of spaces only."""
    return F.rtrim(_col(line)) == F.lit("")


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters A-Z only; every other character is kept."""
    return F.translate(_col(c), _UPPER, _LOWER)
