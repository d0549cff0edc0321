"""Secret detection and redaction: regexes for known formats, a randomness score for the rest.

Uses only row-level column expressions, with no shuffle and no Python on the executors.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.documents import text_or_empty, with_struct_fields, with_text
from playledger.llm.expressions import let, prefix_scan
from playledger.llm.markov import RandomnessModel

# An assignment to a credential-like name, and the minimum length of the assigned value.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 6

# Access key ids of 20 characters or more, and hexadecimal strings of 24 or more.
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_PATTERN = r"[0-9a-f]{24,}"

# Candidate strings scored by the Markov chains, and the kind given to those classified as random.
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
RANDOM_KIND = "random"

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def scan_secrets(
    documents: DataFrame, model: RandomnessModel, min_bits: float = 12.0
) -> DataFrame:
    """Add a ``secrets`` column of spans, each with a ``kind``, a ``start`` and an ``end``.

    Positions are zero-based code point offsets, end exclusive. The kinds are ``assign``, ``access``
    and ``hex`` for the patterns, and ``random`` for a candidate whose log-likelihood ratio is at
    least ``min_bits``. Each kind is matched independently, leftmost first, so spans of different
    kinds may overlap. Spans are sorted by start, then by kind in the order above. A null text has
    no spans. Rows are scanned independently, including duplicates.
    """
    spans = secret_spans(text_or_empty(), model, min_bits)
    return with_struct_fields(documents, F.struct(spans.alias("secrets")))


def redact_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_bits: float = 12.0,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each group of overlapping or adjacent secrets with a single ``placeholder``.

    Texts without secrets, including nulls, are left unchanged.
    """

    def redact(spans: Column) -> Column:
        masked = _mask(text_or_empty(), spans, placeholder)
        return F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))

    return with_text(
        documents, let(secret_spans(text_or_empty(), model, min_bits), redact)
    )


def secret_spans(text: Column, model: RandomnessModel, min_bits: float) -> Column:
    """Return the sorted secret spans of a non-null text."""

    def has_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    detectors = {
        "assign": (ASSIGNMENT_PATTERN, has_min_length),
        "access": (ACCESS_KEY_PATTERN, lambda _: F.lit(True)),
        "hex": (HEX_PATTERN, lambda _: F.lit(True)),
        RANDOM_KIND: (
            CANDIDATE_PATTERN,
            lambda match: model.log_likelihood_ratio(match) >= min_bits,
        ),
    }
    spans = [
        _match_spans(text, *detector, order)
        for order, detector in enumerate(detectors.values())
    ]
    kinds = F.array(*map(F.lit, detectors))
    return F.transform(
        F.sort_array(F.concat(*spans)),
        lambda span: F.struct(
            F.get(kinds, span["order"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def _match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column], order: int
) -> Column:
    """Locate the matches that satisfy ``predicate``, using prefix sums of gap and match lengths."""

    def to_span(match: Column, end: Column) -> Column:
        start = (end - F.length(match)).alias("start")
        return F.when(
            predicate(match),
            F.struct(start, F.lit(order).alias("order"), end.alias("end")),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, prefix_scan(lengths, add), to_span)
        return F.when(F.size(matches) > 0, F.array_compact(spans)).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _mask(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the gaps between spans with ``placeholder``. UTF-32 allows slicing without a scan."""
    starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    ends = F.array_append(spans["start"], F.length(text))

    def join_gaps(utf32: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            content = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            decoded = F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), content), "UTF-32")
            is_first_or_last = (start == 0) | (4 * end == F.length(utf32))
            return F.when((start < end) | is_first_or_last, decoded)

        return F.array_join(F.zip_with(starts, ends, extract_gap), placeholder)

    return let(F.encode(text, "UTF-32"), join_gaps)
