"""Expression helpers for row-level operators built on Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that delimit words, for use in a regex character class.
BLANKS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Without this binding, an expression used inside a lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_into_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, f"[{BLANKS}]+"), "")


def split_into_lines(text: Column) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return F.split(text, "\n", -1)


def has_word(text: Column) -> Column:
    """Check whether the text contains any character other than ASCII whitespace."""
    return text.rlike(f"[^{BLANKS}]")


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(values: Column, kind: str = "long") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(kind), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a cumulative sum, with an associative ``combine``.

    The stride doubles at each step, which takes O(n log n) work, whereas appending to an array in
    a fold would take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        num_steps = F.ceil(F.log2(F.size(array) + 1)).cast("int")
        return F.aggregate(index_range(num_steps), array, scan_step)

    return let(values, scan)
