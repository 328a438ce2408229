"""Column expressions for embeddings. Arithmetic is done in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from picmill.functions.values import bind, is_finite


def is_nonzero(vector: Column | str) -> Column:
    """Return whether the vector has at least one non-null, nonzero element."""
    return F.exists(vector, lambda x: x != 0)


def is_valid_vector(vector: Column | str, dimension: int | None = None) -> Column:
    """Return whether the vector is finite, nonzero and, if specified, of size ``dimension``."""
    # Without a match, array_contains returns null rather than false if the array contains a null.
    is_complete = ~F.array_contains(vector, F.lit(float("nan")).cast("float"))
    is_valid = (
        is_complete & is_finite(F.array_min(vector)) & is_finite(F.array_max(vector))
    )
    if dimension is not None:
        is_valid = (F.array_size(vector) == dimension) & is_valid
    return is_valid & is_nonzero(vector)


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def l2_normalize(vector: Column | str) -> Column:
    """Scale the vector to unit length. A zero vector stays zero."""
    divisor = F.coalesce(F.nullifzero(norm(vector)), F.lit(1.0))
    return bind(divisor, lambda magnitude: F.transform(vector, lambda x: x / magnitude))


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two vectors, or 0 if either is a zero vector."""
    return dot(left, right) / F.coalesce(
        F.nullifzero(norm(left) * norm(right)), F.lit(1.0)
    )
