"""Text normalization for comparing titles and genres."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_title(title: Column) -> Column:
    """Lowercase a title and collapse and trim its whitespace. Accents are preserved."""
    return F.trim(F.regexp_replace(F.lower(title), r"[ \t\r\n]+", " "))


def normalize_genres(genres: Column) -> Column:
    """Trim and lowercase genres, removing nulls, empty strings and duplicates."""
    normalized = F.transform(genres, lambda genre: F.trim(F.lower(genre)))
    return F.array_except(normalized, F.array(F.lit(""), F.lit(None)))
