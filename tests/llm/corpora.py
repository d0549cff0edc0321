"""Small test corpora. All texts and credentials in them are synthetic."""

import random
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "two words",
    "  leading and trailing  ",
    "tabs\tand\x0bvertical\x0cfeeds\r\nin one text",
    "It's 12,345.67 - don't  stop   here \n\n  indented",
    "no\u00a0break \u00a0 and\u2003em \u3000 wide \u0085 next \x1c file",
    "é É\u0301 ß İ ΟΔΟΣ 日本語のテキスト 🙂 🙂\u200d↕\ufe0f \U0010ffff",
    "a <|endoftext|> b  <|endoftext|>c <s> </s> <unk> <0x41>",
    "▁marked ▁ blanks▁▁",
    "nul\x00inside \ufffd",
    "x" * 3000,
    " " * 1500 + "far",
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return all edge-case texts, plus null ids, a duplicate row and an id with two texts."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (None, "a text without an id"),
        (None, None),
        (-5, "a row that comes twice"),
        (-5, "a row that comes twice"),
        (2**62, "one text of this id"),
        (2**62, "and quite another one"),
    ]


def random_words(rng: random.Random, size: int = 2000) -> list[str]:
    """Generate random pronounceable words."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(size)]


def random_prose(rng: random.Random, words: list[str], num_words: int) -> str:
    """Generate ``num_words`` words of text with random punctuation and line breaks."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(rng.choice(words) + separator for separator in separators).strip()


def random_string(rng: random.Random, length: int, alphabet: str | None = None) -> str:
    return "".join(
        rng.choices(alphabet or string.ascii_letters + string.digits, k=length)
    )


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def edit_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Create a near-duplicate by deleting random words or replacing them with noise."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = [random_string(rng, 2, "abc")] * rng.randint(
            len(words) == 1, 1
        )
    return " ".join(words)


def corrupt_text(rng: random.Random, text: str) -> str:
    """Corrupt clean text in one of three ways: append symbols, uppercase or repeat each word."""
    replacement = rng.choice(
        [
            lambda match: match[0] + rng.choice("#$%") * 3,
            lambda match: f"{match[0].upper()}!!",
            lambda match: " ".join([match[0]] * 3),
        ]
    )
    return re.sub(r"\S+", replacement, text)


def make_labelled_corpus(
    rng: random.Random, words: list[str], num_docs: int
) -> list[tuple]:
    """Generate ``(doc_id, text, label)`` rows. Every fourth text is corrupted and labelled 0."""
    texts = [random_prose(rng, words, rng.randint(30, 300)) for _ in range(num_docs)]
    return [
        (doc_id, text, 1) if doc_id % 4 else (doc_id, corrupt_text(rng, text), 0)
        for doc_id, text in enumerate(texts)
    ]


def write_corpus(spark, folder: Path, rows: list[tuple], labels: list[tuple]) -> str:
    """Write corpus tables with extra columns whose names collide with those the operators add."""
    names = "key row start ids score kept label place secrets matches n_words set_id a.b".split()
    metadata = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    vectors = [(doc_id, [float(len(text or "")), 1.0]) for doc_id, text in rows]
    tables = {
        "documents": make_documents_df(spark, rows).withColumns(metadata),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "embeddings": spark.createDataFrame(
            vectors, "vec_id long, embedding array<float>"
        ),
    }
    for name, df in tables.items():
        colliding_df = df.withColumns(dict.fromkeys(names, F.lit("clash")))
        colliding_df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
