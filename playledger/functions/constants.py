"""Build literal columns from small Python values."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, kind: str) -> Column:
    """Convert nested lists and dicts to a literal of Spark type ``kind``.

    The value is serialized as one JSON string and constant-folded during query planning, whereas
    ``lit`` would build one expression per element.
    """
    return F.from_json(F.lit(json.dumps(value)), kind)


def map_literal(mapping: Mapping[int, object], kind: str) -> Column:
    """Build a map literal with integer keys and values of Spark type ``kind``."""
    entries = [{"key": key, "value": value} for key, value in mapping.items()]
    return F.map_from_entries(
        typed_literal(entries, f"array<struct<key: int, value: {kind}>>")
    )
