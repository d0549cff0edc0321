import random

import pytest

from tests.llm.corpora import random_words, make_edge_case_rows, random_prose


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture
def words(chance) -> list[str]:
    return random_words(chance)


@pytest.fixture
def rows(chance, words) -> list[tuple]:
    """Return a shuffled mix of typical documents, one very long document and all edge cases."""
    lengths = [*(chance.randint(1, 400) for _ in range(60)), 60_000]
    docs = [
        *enumerate(random_prose(chance, words, length) for length in lengths),
        *make_edge_case_rows(),
    ]
    chance.shuffle(docs)
    return docs
