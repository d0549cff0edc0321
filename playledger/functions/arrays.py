"""Array expressions for the ordered id lists of tracks, albums and top lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_element(values: Column) -> Column:
    """Return the first element (e.g. a track's lead artist), or null for a null or empty array."""
    return F.get(values, 0)


def distinct_elements(values: Column) -> Column:
    """Remove nulls and duplicates from an array, preserving first-occurrence order."""
    return F.array_except(values, F.array(F.lit(None)))


def position_in(values: Column, value: Column) -> Column:
    """Return the 1-based index of the first match, counting null elements, or null if absent."""
    return F.nullif(F.array_position(values, value), F.lit(0)).cast("int")
