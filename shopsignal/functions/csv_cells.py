"""Expressions for splitting CSV lines (RFC 4180) and parsing numeric cells.

Spark's CSV reader silently repairs malformed quoting and assumes one column order for all files. Exports
need per-line quote validation and per-file column order, so they are parsed with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_CELL = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = rf"\A(?:{_CELL})(?:,(?:{_CELL}))*+\z"
_INTEGER = r"\A *+[+-]?\d++ *+\z"
_DECIMAL = r"\A *+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN) *+\z"


def split_cells(line: Column) -> Column:
    """Split a line into cells, preserving quotes. Return null if the quoting is malformed."""
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), quoted_cells
    )


def unquote(cell: Column) -> Column:
    content = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def parse_integer(cell: Column) -> Column:
    """Parse an optionally signed 64-bit integer, allowing surrounding spaces. Return null if invalid."""
    return F.when(cell.rlike(_INTEGER), cell.try_cast("bigint"))


def parse_decimal(cell: Column) -> Column:
    """Parse a decimal number or NaN as a double, allowing surrounding spaces. Return null if invalid."""
    return F.when(cell.rlike(_DECIMAL), cell.try_cast("double"))
