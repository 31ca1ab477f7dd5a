"""Normalise join keys stored as strings in one table and as numbers in another."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, when


def parse_numeric_id(raw_id: Column) -> Column:
    """Cast a string ID to bigint if it round-trips exactly; return null for values like '007', '7.0' or ' 7'.

    Joining on the result is equivalent to comparing both IDs as strings, but casts only the smaller table
    and keeps a compact numeric join key on the order lines.
    """
    numeric_id = raw_id.try_cast("bigint")
    return when(numeric_id.cast("string") == raw_id, numeric_id)


def strip_commas(raw_id: Column) -> Column:
    """Remove the thousands separators that spreadsheets add to long IDs."""
    return replace(raw_id, lit(","))
