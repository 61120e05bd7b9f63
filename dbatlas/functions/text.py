"""Column expressions shared by the listings: units, escaping, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MB = 1048576


def to_mb(bytes_col: str | Column) -> Column:
    """Bytes as megabytes, rounded half up to 3 decimals, as DECIMAL(18,3)."""
    c = F.col(bytes_col) if isinstance(bytes_col, str) else bytes_col
    return F.round(c.cast("decimal(38,0)") / F.lit(BYTES_PER_MB), 3).cast("decimal(18,3)")


def html_escape(c: str | Column) -> Column:
    """Escape text for HTML: ampersand first, then angle brackets and quotes."""
    col = F.col(c) if isinstance(c, str) else c
    col = F.replace(col, F.lit("&"), F.lit("&amp;"))
    col = F.replace(col, F.lit("<"), F.lit("&lt;"))
    col = F.replace(col, F.lit(">"), F.lit("&gt;"))
    col = F.replace(col, F.lit('"'), F.lit("&quot;"))
    return F.replace(col, F.lit("'"), F.lit("&#39;"))


def html_source(c: str | Column) -> Column:
    """Source text made displayable: escaped, line ends as breaks, indentation kept.

    CR LF pairs and then lone LFs become ``<br>``; a tab becomes four hard
    spaces and every space one hard space.
    """
    col = html_escape(c)
    col = F.replace(col, F.lit("\r\n"), F.lit("<br>"))
    col = F.replace(col, F.lit("\n"), F.lit("<br>"))
    col = F.replace(col, F.lit("\t"), F.lit("&nbsp;&nbsp;&nbsp;&nbsp;"))
    return F.replace(col, F.lit(" "), F.lit("&nbsp;"))


def on_off(c: str | Column) -> Column:
    """A flag worded ON or OFF; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col, F.lit("ON")).when(~col, F.lit("OFF"))


def display_length(max_length: str | Column, base_type: str | Column) -> Column:
    """Declared length in characters: wide-character types count two bytes each; -1 stays."""
    ml = F.col(max_length) if isinstance(max_length, str) else max_length
    bt = F.lower(F.col(base_type) if isinstance(base_type, str) else base_type)
    return F.when(bt.isin("nchar", "nvarchar") & (ml != -1), F.floor(ml / 2).cast("int")).otherwise(ml)


def width_or_zero(max_length: str | Column) -> Column:
    """Column width for row-size sums: unbounded (-1) counts as 0."""
    ml = F.col(max_length) if isinstance(max_length, str) else max_length
    return F.when(ml == -1, F.lit(0)).otherwise(ml).cast("bigint")
