"""Generate small random tables with a high density of edge cases.

Values are drawn from a few boundary cases: tied timestamps, gaps equal to the session timeout, DST
transitions, ids that differ only in case, slots with multiple current rows, and skew towards one
listener and track. All data, including the malformed payloads, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta

from playledger import feeds
from playledger.sources.inputs import PITCH_CLASSES
from playledger.tables import AUDIO_MEASURES, RANK_COLUMNS
from tests.support import OPEN_END, at, ids, play, polled, ranking, response

TRACK_IDS = [
    "hit",
    "Hit",
    "hit!",
    "é",
    "😀",
    "ｚ",
    *(f"t{number}" for number in range(34)),
]
ARTIST_IDS = ["A0", *(f"a{number}" for number in range(14))]
ALBUM_IDS = ["B0", *(f"b{number}" for number in range(9))]
NAMES = [
    "Echo",
    " echo\t",
    "ECHO",
    "Écho",
    "A\r\n B",
    "a b",
    '"Quoted" 🎵',
    "",
    " ",
    None,
]
GENRES = ["rock", " Rock", "POP ", "früh", "", None]

BROKEN_PAYLOADS = [
    None,
    "",
    "null",
    "<html></html>",
    '{"error":{"status":429}}',
    '{"items":null}',
]
INVALID_TIMES = [
    None,
    "",
    "soon",
    "2024-10-21T10:00:00",
    "2024-02-30T10:00:00Z",
    "2024-10-21T24:00:00Z",
]
RELEASE_DATES = [
    "1999",
    "1999-07",
    "1999-07-04",
    "0000",
    "2019-02-30",
    "1999-7",
    " 1999",
    "",
    None,
]

# Timestamps just before a DST transition or the end of a week, month or year.
BOUNDARY_TIMES = [
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 10, 7, 30),
    datetime(2024, 8, 31, 23, 30),
    datetime(2024, 10, 20, 23, 30),
    datetime(2024, 11, 3, 0, 30),
    datetime(2024, 11, 3, 6, 0),
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table."""
    gen = _EdgeCaseGenerator(seed)
    return {
        "top_list_responses": gen.responses(feeds.TOP_LIST_FEED, 120, gen.list_entry),
        "play_responses": gen.responses(feeds.PLAY_FEED, 50, gen.poll_entry)
        + gen.full_polls(),
        "track_responses": gen.responses(feeds.TRACK_FEED, 30, gen.track_entry),
        "feature_responses": gen.responses(feeds.FEATURE_FEED, 60, gen.feature_entry),
        "artist_responses": gen.responses(feeds.ARTIST_FEED, 12, gen.artist_entry),
        "album_responses": gen.responses(feeds.ALBUM_FEED, 12, gen.album_entry),
        "stored_plays": gen.plays(),
        "stored_rankings": gen.rankings(),
        "stored_tracks": [gen.track(track_id) for track_id in TRACK_IDS[:30]],
        "stored_artists": [
            gen.artist_entry() | {"artist_id": id_} for id_ in ARTIST_IDS[:10]
        ],
        "stored_albums": [gen.album(album_id) for album_id in ALBUM_IDS[:7]],
        "song_keys": [
            {"key": key, "key_alpha": name} for key, name in enumerate(PITCH_CLASSES)
        ],
    }


class _EdgeCaseGenerator(random.Random):
    def listener_id(self) -> int:
        return self.choice([1, 1, 1, 2, 5, -3])

    def track_id(self) -> str:
        return self.choice(self.choice([TRACK_IDS[:1], TRACK_IDS[:5], TRACK_IDS]))

    def some(self, values: list) -> list | None:
        length = self.choice([None, 0, 1, 1, 1, 2, 2, 4])
        return None if length is None else self.choices([*values, None], k=length)

    def objects(self, values: list) -> list | None:
        sampled_ids = self.some(values)
        return sampled_ids and ids(*sampled_ids)

    def play_time(self) -> datetime:
        boundary = self.choice(BOUNDARY_TIMES)
        seconds = self.choice([0, 1, 1800, 1801, 3600, 5401, 9000])
        return boundary + timedelta(seconds=seconds)

    def responses(self, feed: feeds.Feed, count: int, make_entry) -> list[dict]:
        rows = []
        for response_id in self.sample(range(count), count):
            length = self.choice([0, 3, 6, 14])
            entries = [
                self.choice([None, {}, *[make_entry()] * 10]) for _ in range(length)
            ]
            days = self.randrange(4)
            seconds = self.choice([-300, 0, 0.5, 300, 600, 601])
            fetched_at = at(days=days, seconds=seconds)
            row = response(
                feed,
                response_id,
                entries,
                listener_id=self.listener_id(),
                time_range=self.choice(list(RANK_COLUMNS)),
                fetched_at=fetched_at,
                landed_at=fetched_at + timedelta(days=self.choice([0, 0, 0, 1, 9])),
            )
            payload = row["payload"]
            if self.random() < 0.15:
                row["payload"] = self.choice(
                    [*BROKEN_PAYLOADS, payload[:-1], payload + "}"]
                )
            elif self.random() < 0.3:
                row["payload"] = json.dumps(
                    json.loads(payload), indent=2, ensure_ascii=False
                )
            rows += [row] * self.choice([1, 1, 1, 3])
        return rows

    def full_polls(self) -> list[dict]:
        def make_poll(index: int) -> dict:
            start = at(days=20 + index + self.randrange(3))
            times = (start + timedelta(minutes=offset) for offset in range(49))
            entries = [polled(self.track_id(), time) for time in times]
            entries += [None] * self.choice([0, 1, 1])
            fetched_at = at(days=40 + index // 3)
            return response(
                feeds.PLAY_FEED, 1000 + index, entries, fetched_at=fetched_at
            )

        return [make_poll(index) for index in range(9)]

    def list_entry(self) -> dict:
        return {"id": self.track_id(), "type": "track"}

    def poll_entry(self) -> dict:
        suffixes = ["Z", "Z", ".999Z", ".1Z", "+05:30", ".5-00:30"]
        played_at = self.play_time().isoformat() + self.choice(suffixes)
        track_id = self.choice([None, *[self.track_id()] * 9])
        return polled(
            track_id, self.choice([self.choice(INVALID_TIMES), *[played_at] * 9])
        )

    def details(self) -> dict:
        return {
            "name": self.choice(NAMES),
            "popularity": self.choice([None, 0, 50, 50, 100]),
            "duration_ms": self.choice(
                [None, 0, 2000, 215999, 217999, 219999, 222000, 3_600_000]
            ),
            "explicit": self.choice([None, True, False]),
            "total_tracks": self.choice([None, 1, 2, 60]),
        }

    def feature_entry(self) -> dict:
        measures = {
            name: self.choice([None, *[0, 2.5e-05, 0.5, 1] * 6])
            for name in AUDIO_MEASURES
        }
        categories = {
            "key": self.choice([None, -1, 0, 11]),
            "mode": self.choice([None, 0, 1, 2]),
        }
        constants = {"time_signature": 4, "liveness": 0.1}
        return {"id": self.track_id()} | categories | measures | constants

    def track_entry(self) -> dict:
        album = self.choice(ids(None, *ALBUM_IDS))
        id_fields = {
            "id": self.track_id(),
            "artists": self.objects(ARTIST_IDS),
            "album": album,
        }
        return id_fields | self.details()

    def artist_entry(self) -> dict:
        return {
            "id": self.choice(ARTIST_IDS),
            "genres": self.some(GENRES),
        } | self.details()

    def album_entry(self) -> dict:
        return self.details() | {
            "id": self.choice(ALBUM_IDS),
            "artists": self.objects(ARTIST_IDS),
            "release_date": self.choice(RELEASE_DATES),
            "tracks": self.choice([None, *[{"items": self.objects(TRACK_IDS)}] * 4]),
        }

    def track(self, track_id: str) -> dict:
        id_fields = {
            "track_id": track_id,
            "artist_id": self.choice([None, *["a0"] * 12, *ARTIST_IDS]),
            "artist_ids": self.some(ARTIST_IDS),
            "album_id": self.choice([None, *ALBUM_IDS]),
        }
        return self.details() | self.feature_entry() | id_fields

    def album(self, album_id: str) -> dict:
        release_date = self.choice([None, date(1999, 1, 1), date(2024, 2, 29)])
        track_ids = self.choice(
            [self.some(TRACK_IDS), ["hit", "hit", *self.sample(TRACK_IDS, 2)]]
        )
        album_fields = {
            "album_id": album_id,
            "release_date": release_date,
            "track_ids": track_ids,
        }
        return self.details() | album_fields

    def plays(self) -> list[dict]:
        times = [self.play_time() for _ in range(250)]
        times += [
            at(days=-day, minutes=self.randrange(90))
            for day in range(40)
            for _ in range(25)
        ]
        rows = [
            play(self.listener_id(), self.choice([None, *[self.track_id()] * 15]), time)
            for time in times
        ]
        return [
            *rows,
            *[play(1, "hit", BOUNDARY_TIMES[0])] * 500,
            play(9, None, at(days=100)),
        ]

    def rankings(self) -> list[dict]:
        rows_by_key = {}
        for _ in range(250):
            days = self.choice([-63, -56, -50, -50, -14, -7, 0])
            start = at(days=days, microseconds=self.choice([0, 0, 1]))
            end = self.choice(
                [OPEN_END, start + timedelta(days=self.choice([-1, 0, 7, 13, 42]))]
            )
            list_key = {
                "listener_id": self.choice([1, 1, 2, 5]),
                "time_range": self.choice([*RANK_COLUMNS, "other"]),
            }
            track_id = self.track_id()
            rank = self.choice([1, 2, 3, 4, 5, 50, 51])
            row = ranking(track_id, rank, start, end, **list_key)
            row["is_current"] ^= self.random() < 0.1
            rows_by_key[(row["track_id"], row["rank"], *list_key.values())] = row
        return list(rows_by_key.values())
