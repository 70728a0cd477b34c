"""Cleaning raw host-to-country lookup lines.

The lookup is headerless ``host,country`` text without quoting rules.  A line
loses one leading byte-order mark and all trailing commas, then splits at
every comma; only lines giving exactly two fields are usable.  Both fields
lose every character from U+0000 to U+0020 at either end (Spark's ``trim``
removes spaces only, and a no-break space U+00A0 is deliberately kept).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters stripped from both ends of lookup fields: U+0000 through U+0020.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x00, 0x21))

#: The byte-order mark some lookup files start with.
BOM = "﻿"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_bom(line: Column | str = "line") -> Column:
    """Remove one leading U+FEFF."""
    c = _col(line)
    return F.when(F.startswith(c, F.lit(BOM)), F.substr(c, F.lit(2))).otherwise(c)


def lookup_fields(line: Column | str = "line") -> Column:
    """Fields of a lookup line (BOM already removed): trailing commas dropped, split at commas.

    ``\\z`` anchors at the true end of the text; ``$`` would also match before
    a final line terminator such as a carriage return.
    """
    return F.split(F.regexp_replace(_col(line), r",+\z", ""), ",")


def strip_control(c: Column | str) -> Column:
    """Remove characters U+0000-U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))
