"""Distinguish random strings from ordinary identifiers using two character-level Markov chains."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.constants import typed_literal
from playledger.llm.documents import bounded_sample, document_key, text_or_empty
from playledger.llm.expressions import index_range, let, total

# Characters with their own state. State 0 is the start state and also covers all other characters.
ALPHABET = string.ascii_letters + string.digits + "+/_-="
NUM_STATES = len(ALPHABET) + 1

# Common source code words, included so that identifiers score as non-random on any corpus.
CODE_WORDS = """
abstract access account action adapter address application array async attribute authentication
background batch buffer build button cache callback channel check child class click client column
command component configuration connection container content context controller convert count create
current database default delete description directory display document download element enabled
environment error event exception execute export factory field file filter format function get
global group handler header height helper html http image import index input instance interface item
java json key layout length library list listener load local lookup manager maximum message method
model module name network node number object offset option output package page parameter parse path
policy process product profile project property provider query queue read request resource response
result schema search security select server service session set settings size source sql src start
state status storage stream string system table target template test text thread timeout type update
url user util validate value version view widget width window worker write xml
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios, in bits, of random versus non-random strings."""

    evidence: tuple[float, ...]

    def log_likelihood_ratio(self, text: Column) -> Column:
        """Return a string's log-likelihood ratio in bits. Positive values suggest it is random."""
        log_ratios = typed_literal(list(self.evidence), "array<double>")
        return total(
            F.transform(_transitions(text), lambda i: F.get(log_ratios, i)), "double"
        )


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.02
) -> RandomnessModel:
    """Fit one Markov chain per class to ``sample`` strings labelled by the ``random`` column.

    All samples are counted, but only the two transition count tables are collected to the driver.
    Each state's distribution is mixed with a uniform distribution of weight ``smoothing``, which
    bounds the log-likelihood ratio of unseen transitions. Null samples and labels are ignored.
    """
    transitions = samples.where(F.col("random").isNotNull()).select(
        F.col("random").cast("int"),
        F.explode(_transitions(F.col("sample"))).alias("step"),
    )
    counts = np.full((2, NUM_STATES, NUM_STATES), 0.5)
    for label, transition, count in (
        transitions.groupBy("random", "step").count().collect()
    ):
        counts[label].flat[transition] += count
    probs = (1 - smoothing) * counts / counts.sum(
        axis=2, keepdims=True
    ) + smoothing / NUM_STATES
    return RandomnessModel(
        tuple(np.log2(probs[1] / probs[0]).round(3).ravel().tolist())
    )


def generate_training_samples(
    documents: DataFrame, sample_size: int = 500
) -> DataFrame:
    """Generate synthetic training samples for a corpus with no labelled secrets.

    Negative samples are identifiers in common naming styles, built from ``CODE_WORDS`` and the
    words of at most ``sample_size`` documents. Each is paired with a positive (random) sample: a
    hash of the same words in a common key encoding.
    """
    spark = documents.sparkSession
    sampled_df = bounded_sample(documents, document_key(), sample_size)
    word_pattern = r"(?<![A-Za-z0-9+/])[A-Z]?[a-z]+(?![A-Za-z0-9+/])"
    corpus_words = F.regexp_extract_all(text_or_empty(), F.lit(word_pattern), 0)
    vocabulary = typed_literal(CODE_WORDS, "array<string>")
    code_words = F.transform(
        F.sequence(F.lit(1), F.lit(300)), lambda i: _pick(vocabulary, F.hash("id", i))
    )
    words_df = sampled_df.select(corpus_words.alias("words")).union(
        spark.range(300).select(code_words)
    )
    triples = words_df.repartition(spark.sparkContext.defaultParallelism).select(
        F.explode(_word_triples(F.col("words"))).alias("words")
    )
    words_hash = F.hash("words")
    sample_pair = F.array(
        _pick(_synthetic_names(F.col("words")), words_hash),
        _pick(_synthetic_secrets(F.col("words")), words_hash),
    )
    samples = triples.select(F.posexplode(sample_pair).alias("random", "sample"))
    return samples.select("sample", F.col("random").cast("boolean"))


def _transitions(text: Column) -> Column:
    """Encode each character's (previous, current) state pair as a flat transition matrix index."""

    def encode_transitions(states: Column) -> Column:
        def encode_transition(state: Column, index: Column) -> Column:
            return F.coalesce(F.get(states, index - 1), F.lit(0)) * NUM_STATES + state

        return F.transform(states, encode_transition)

    characters = F.array_remove(F.split(text, ""), "")
    return let(
        F.transform(characters, lambda char: F.instr(F.lit(ALPHABET), char)),
        encode_transitions,
    )


def _pick(choices: Column, hash_value: Column) -> Column:
    return let(choices, lambda items: F.get(items, F.pmod(hash_value, F.size(items))))


def _word_triples(words: Column) -> Column:
    """Return the distinct non-overlapping word triples.

    Triples are joined into strings so that Spark deduplicates them by hash instead of pairwise.
    """

    def build_phrase(index: Column) -> Column:
        return F.lower(
            F.concat_ws(" ", *(F.get(words, 3 * index + offset) for offset in range(3)))
        )

    phrases = F.array_distinct(
        F.transform(index_range((F.size(words) / 3).cast("int")), build_phrase)
    )
    return F.transform(phrases, lambda phrase: F.split(phrase, " "))


def _synthetic_names(words: Column) -> Column:
    """Format the words in common identifier, path and file name styles."""
    pascal_case = F.replace(F.initcap(F.array_join(words, " ")), F.lit(" "), F.lit(""))
    date = F.date_add(
        F.lit("2000-01-01"), F.pmod(F.xxhash64(words), F.lit(10_000)).cast("int")
    )
    return F.array(
        F.array_join(words, ""),
        F.array_join(words, "_"),
        F.array_join(words, "-"),
        F.array_join(words, "/"),
        F.upper(F.array_join(words, "_")),
        pascal_case,
        F.concat(F.get(words, 2), pascal_case),
        F.concat_ws("-", words, date.cast("string")),
        F.concat_ws("_", words, F.crc32(F.get(words, 0)).cast("string")),
    )


def _synthetic_secrets(words: Column) -> Column:
    """Hash the words and return the digest in common key and token encodings."""
    digest = F.sha2(F.array_join(words, " "), 256)
    base64 = F.base64(F.unhex(digest))
    alnum = F.translate(base64, "+/=", "")
    short_hex = F.substring(digest, 1, 32)
    url_safe = F.translate(base64, "+/=", "-_")
    return F.array(
        short_hex,
        F.upper(short_hex),
        base64,
        url_safe,
        alnum,
        F.upper(alnum),
        F.lower(alnum),
    )
