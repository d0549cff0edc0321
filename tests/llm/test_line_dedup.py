import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playledger.llm.line_dedup import dedupe_lines, drop_repeated_lines
from tests.llm.brute_force import deduplicate_lines
from tests.llm.corpora import make_documents_df, random_string
from tests.support import get_physical_plan


def apply_random_edits(rng, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.fixture
def similar(rows, chance) -> list[tuple]:
    """Return the base rows plus documents with lines of varying length, near duplicates and a shared footer."""
    lines = [
        random_string(chance, length, "aab é")
        for length in [*range(1, 140), 255, 256, 1024, 30_000]
    ]
    lines += [
        apply_random_edits(chance, line, chance.randint(0, 2))
        for line in lines
        for _ in range(5)
    ]
    base = random_string(chance, 48)
    lines += [base, *(base[:pos] + base[pos + 1 :] for pos in range(48))]
    lines += [f"{base[:9]}{chr(0x4E00 + i)}{base[10:]}" for i in range(200)]
    chance.shuffle(lines)
    texts = [
        "\n".join([*lines[start::150], "", "a footer for all"]) for start in range(150)
    ]
    return [*rows, *enumerate(texts, 2000)]


@pytest.mark.parametrize("max_edits, shortest_near", [(1, 20), (1, 1), (0, 20)])
def test_line_deduplication_matches_brute_force(
    spark, similar, max_edits, shortest_near
):
    result = dedupe_lines(
        make_documents_df(spark, similar), max_edits, shortest_near
    ).collect()
    expected = deduplicate_lines(similar, shortest_near if max_edits else math.inf)
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        (row[0], expected[row]) for row in similar
    )


def test_removed_lines_are_listed_by_reason(spark):
    rows = [
        (2, "the quick brown fox jumps!\n\nhome\nthe quick brown fox jumped"),
        (1, "the quick brown fox jumps\nhome\nhome\nsome"),
    ]
    assert [
        tuple(row)
        for row in dedupe_lines(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    ] == [
        (1, "the quick brown fox jumps\nhome\nsome", 4, [2], []),
        (2, "\nthe quick brown fox jumped", 4, [2], [0]),
    ]


def test_long_lines_match_at_edit_distance_one_but_not_two(spark, chance):
    line = random_string(chance, 256_000)
    texts = [
        line,
        line[:70_000] + line[70_001:],
        f"{line}é",
        f"é{line[:99]}é{line[99:]}",
    ]
    result_df = dedupe_lines(make_documents_df(spark, [*enumerate(texts)])).select(
        "doc_id", "near_lines"
    )
    assert dict(result_df.collect()) == {0: [], 1: [0], 2: [0], 3: []}


def test_drops_emptied_documents_and_preserves_extra_columns(spark):
    rows = [(1, "one\ntwo"), (2, "two\n\none"), (3, "two\nthree"), (4, None), (5, " ")]
    extra_columns = {
        "n_chars": F.lit(0),
        "key": F.lit("k"),
        "row": F.lit("r"),
        "n_lines": F.lit("n"),
    }
    deduplicated_df = drop_repeated_lines(
        make_documents_df(spark, rows).withColumns(extra_columns)
    ).orderBy("doc_id")
    assert [tuple(row) for row in deduplicated_df.collect()] == [
        (1, "one\ntwo", 7, "k", "r", "n"),
        (3, "three", 5, "k", "r", "n"),
        (4, None, None, "k", "r", "n"),
        (5, " ", 1, "k", "r", "n"),
    ]


def test_texts_are_shuffled_only_once(spark, small_sample):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated_df = drop_repeated_lines(
        session.read.parquet(f"{small_sample}/documents.parquet")
    )
    deduplicated_df.collect()
    assert (
        get_physical_plan(deduplicated_df)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )
