"""Parse raw responses into typed rows and quarantine rows.

``parse`` parses each payload once. ``flatten`` and ``validate_responses`` both consume its output,
and every entry of a parseable response is either flattened or reported as invalid, never both.
"""

from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger import feeds
from playledger.feeds import Feed
from playledger.functions.arrays import first_element
from playledger.functions.times import parse_instant, parse_release_date
from playledger.operators.keys import first_per_key
from playledger.tables import AUDIO_FEATURES, LIST_KEY

# Sort keys for ordering entries by fetch time or by landing time.
FETCH_ORDER = ("fetched_at", "response_id", "position")
LANDING_ORDER = ("landed_at", "response_id", "position")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's array into ``entries``, or null if it is missing or the JSON is invalid.

    Play feed entries also get ``played_utc``, which is null if the timestamp is missing or invalid.
    """
    # Spark's JSON parser ignores text after the first value and accepts a single object as an
    # array. To validate strictly, wrap the payload in an array whose second element is a sentinel
    # response with one entry. The sentinel stays at that index only if the payload is exactly one
    # JSON value, and the payload cannot forge it because it is the payload's own hash.
    sentinel = F.xxhash64("payload").cast("string")
    prefix, suffix = feed.lone_entry.split("?")
    wrapped_json = F.concat(
        F.lit("["), "payload", F.lit(f",{prefix}"), sentinel, F.lit(f"{suffix}]")
    )
    document = F.from_json(wrapped_json, f"array<{feed.payload_type}>", _STRICT_JSON)
    arrays = F.col(f"document.{feed.array}" if feed.array else "document")
    payload_entries = F.get(arrays, 0)
    sentinel_entry = F.get(F.get(arrays, 1), 0)
    if feed is feeds.PLAY_FEED:
        payload_entries = F.transform(
            payload_entries,
            lambda entry: entry.withField(
                "played_utc", parse_instant(entry["played_at"])
            ),
        )
    entries = F.when(
        reduce(getitem, feed.id_field.split("."), sentinel_entry) == sentinel,
        payload_entries,
    )
    documents = responses.withColumn("document", _evaluated_once(document))
    return documents.select(
        *responses.columns, _evaluated_once(entries).alias("entries")
    )


def _evaluated_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so the optimizer does not inline it into every filter."""
    return F.explode_outer(F.array(expr))


def filter_readable(parsed: DataFrame) -> DataFrame:
    """Keep successfully parsed responses and drop the raw payload. Does not deduplicate."""
    return parsed.where(F.col("entries").isNotNull()).drop("payload")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate responses. Steps that are unaffected by duplicates skip this shuffle."""
    # Duplicates share an owner, and including its columns lets Spark reuse partitioning by owner.
    owner_cols = [name for name in LIST_KEY if name in responses.columns]
    return responses.dropDuplicates(["response_id", *owner_cols])


def get_latest_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the most recently fetched response per owner, such as a listener and time range."""
    return first_per_key(
        responses, list(feed.owner), [F.desc("fetched_at"), F.desc("response_id")]
    )


def page(parsed: DataFrame, offset: int, limit: int) -> DataFrame:
    """Keep up to ``limit`` entries of each response after ``offset``. Positions restart at 1."""
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    return parsed.withColumn("entries", F.slice("entries", offset + 1, limit))


def explode_entries(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return a row per ``entry`` with an ID. ``position`` is 1-based and assigned before filtering."""
    return (
        parsed.select(
            *feed.envelope, F.posexplode("entries").alias("position", "entry")
        )
        .where(F.col(f"entry.{feed.id_field}").isNotNull())
        .withColumn("position", F.col("position") + 1)
    )


def flatten(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return one typed row per valid entry, with the response envelope and its ``position``."""
    fields = [
        value.alias(name)
        for name, value in _FIELD_EXTRACTORS[feed](F.col("entry")).items()
    ]
    flattened = explode_entries(parsed, feed).select(
        *feed.envelope, "position", *fields
    )
    return (
        flattened.where(F.col("played_utc").isNotNull())
        if feed is feeds.PLAY_FEED
        else flattened
    )


def validate_responses(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Add ``faults``, an array with the position and reason of each validation error.

    Only responses with errors retain their raw payload, which keeps the result cheap to cache.
    """
    validation_results = F.transform(
        "entries",
        lambda entry, index: _fault_struct(index + 1, _rejection_reason(entry, feed)),
    )
    faults = F.coalesce(
        F.filter(validation_results, lambda result: result["reason"].isNotNull()),
        F.array(_fault_struct(F.lit(0), F.lit("unreadable"))),
    )
    invalid_payload = F.when(F.size("faults") > 0, F.col("payload"))
    return parsed.withColumn("faults", faults).withColumn("payload", invalid_payload)


def to_quarantine_rows(validated: DataFrame, feed: Feed) -> DataFrame:
    """Convert ``validate_responses`` output to one quarantine row per distinct error, with payload."""
    invalid = validated.where(F.size("faults") > 0)
    return explode_faults(
        deduplicate_responses(
            invalid.select("response_id", "fetched_at", "payload", "faults")
        ),
        feed,
    )


def explode_faults(validated: DataFrame, feed: Feed) -> DataFrame:
    """Build rows like ``to_quarantine_rows``, but skip deduplication to avoid a shuffle."""
    return validated.select(
        F.lit(feed.name).alias("feed"),
        "response_id",
        "fetched_at",
        "payload",
        F.inline("faults"),
    )


def _fault_struct(position: Column, reason: Column) -> Column:
    return F.struct(position.alias("position"), reason.alias("reason"))


def _rejection_reason(entry: Column, feed: Feed) -> Column:
    if feed is feeds.PLAY_FEED:
        missing_id_reason = F.when(entry["track"]["id"].isNull(), "no_id")
        return missing_id_reason.when(entry["played_utc"].isNull(), "bad_time")
    return F.when(entry["id"].isNull(), "no_id")


def _select_fields(entry: Column, *names: str) -> dict[str, Column]:
    return {name: entry[name] for name in names}


def _top_list_fields(entry: Column) -> dict[str, Column]:
    return {"track_id": entry["id"], "rank": F.col("position")}


def _play_fields(entry: Column) -> dict[str, Column]:
    return {"track_id": entry["track"]["id"], **_select_fields(entry, "played_utc")}


def _track_fields(entry: Column) -> dict[str, Column]:
    artist_ids = entry["artists"]["id"]
    return {
        "track_id": entry["id"],
        "artist_id": first_element(artist_ids),
        "artist_ids": artist_ids,
        **_select_fields(entry, "name", "duration_ms", "explicit", "popularity"),
        "album_id": entry["album"]["id"],
    }


def _feature_fields(entry: Column) -> dict[str, Column]:
    return {"track_id": entry["id"], **_select_fields(entry, *AUDIO_FEATURES)}


def _artist_fields(entry: Column) -> dict[str, Column]:
    return {
        "artist_id": entry["id"],
        **_select_fields(entry, "name", "genres", "popularity"),
    }


def _album_fields(entry: Column) -> dict[str, Column]:
    return {
        "album_id": entry["id"],
        **_select_fields(entry, "name", "popularity", "total_tracks"),
        "release_date": parse_release_date(entry["release_date"]),
        "track_ids": entry["tracks"]["items"]["id"],
        "album_artist_id": first_element(entry["artists"]["id"]),
    }


_FIELD_EXTRACTORS = {
    feeds.TOP_LIST_FEED: _top_list_fields,
    feeds.PLAY_FEED: _play_fields,
    feeds.TRACK_FEED: _track_fields,
    feeds.FEATURE_FEED: _feature_fields,
    feeds.ARTIST_FEED: _artist_fields,
    feeds.ALBUM_FEED: _album_fields,
}
