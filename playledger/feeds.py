"""Response envelope and JSON payload schemas for the music service's six feeds."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from playledger.tables import AUDIO_FEATURES

_ID_LIST = "array<struct<id: string>>"


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema definition for a feed of landed responses.

    ``array`` is the payload field holding the entries, or ``None`` for a top-level array.
    ``entry`` is the schema of the fields read from each entry, and ``id_field`` is the field
    required to load it. ``owner`` declares the columns that identify whose data a response holds.
    """

    name: str
    array: str | None
    entry: Mapping[str, str]
    id_field: str = "id"
    owner: Mapping[str, str] = field(default_factory=dict)

    @property
    def envelope(self) -> dict[str, str]:
        """The metadata columns stored alongside the payload. All are non-null."""
        return {
            "response_id": "bigint",
            **self.owner,
            "fetched_at": "timestamp_ntz",
            "landed_at": "timestamp_ntz",
        }

    @property
    def columns(self) -> dict[str, str]:
        return {**self.envelope, "payload": "string"}

    @property
    def lone_entry(self) -> str:
        """A JSON template for a single-entry payload, with ``?`` as the id placeholder."""
        entry = "?"
        for name in reversed(self.id_field.split(".")):
            entry = {name: entry}
        return json.dumps({self.array: [entry]} if self.array else [entry])

    @property
    def payload_type(self) -> str:
        fields = ", ".join(
            f"`{name}`: {data_type}" for name, data_type in self.entry.items()
        )
        array_type = f"array<struct<{fields}>>"
        return f"struct<{self.array}: {array_type}>" if self.array else array_type


TOP_LIST_FEED = Feed(
    "top_list_responses",
    "items",
    {"id": "string"},
    owner={"listener_id": "bigint", "time_range": "string"},
)

PLAY_FEED = Feed(
    "play_responses",
    "items",
    {"track": "struct<id: string>", "played_at": "string"},
    id_field="track.id",
    owner={"listener_id": "bigint"},
)

TRACK_FEED = Feed(
    "track_responses",
    "tracks",
    {
        "id": "string",
        "name": "string",
        "artists": _ID_LIST,
        "album": "struct<id: string>",
        "duration_ms": "int",
        "explicit": "boolean",
        "popularity": "int",
    },
)

FEATURE_FEED = Feed("feature_responses", None, {"id": "string", **AUDIO_FEATURES})

ARTIST_FEED = Feed(
    "artist_responses",
    "artists",
    {"id": "string", "name": "string", "genres": "array<string>", "popularity": "int"},
)

ALBUM_FEED = Feed(
    "album_responses",
    "albums",
    {
        "id": "string",
        "name": "string",
        "artists": _ID_LIST,
        "popularity": "int",
        "release_date": "string",
        "total_tracks": "int",
        "tracks": f"struct<items: {_ID_LIST}>",
    },
)

FACT_FEEDS = (TOP_LIST_FEED, PLAY_FEED)
CATALOG_FEEDS = (TRACK_FEED, FEATURE_FEED, ARTIST_FEED, ALBUM_FEED)
ALL_FEEDS = (*FACT_FEEDS, *CATALOG_FEEDS)

DIMENSION_FEEDS = {"track": TRACK_FEED, "artist": ARTIST_FEED, "album": ALBUM_FEED}
