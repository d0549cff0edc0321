"""Vector arithmetic on fixed-length numeric arrays, unrolled to allow Spark code generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.constants import typed_literal


def dot(left: Column, right: Column, length: int) -> Column:
    """Return the dot product of two vectors."""
    return sum((left[i].cast("double") * right[i] for i in range(length)), F.lit(0.0))


def matrix_vector_product(matrix: list[list[float]], vector: Column) -> Column:
    """Multiply a small constant matrix by a vector."""
    rows = typed_literal(matrix, "array<array<double>>")
    return F.transform(rows, lambda row: dot(row, vector, len(matrix[0])))


def distance(left: Column, right: Column, length: int) -> Column:
    """Return the Euclidean distance between two vectors."""
    return F.sqrt(sum(((left[i] - right[i]) ** 2 for i in range(length)), F.lit(0.0)))


def vector_mean(vector: Column, length: int) -> Column:
    """Aggregate a group's vectors into their element-wise mean."""
    return F.array(*(F.avg(vector[i]) for i in range(length)))
