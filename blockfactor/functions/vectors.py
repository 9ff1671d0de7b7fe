"""Array<double> expressions for factor vectors.

Everything here is a built-in higher-order function (``transform``,
``zip_with``, ``aggregate``, ``forall``), so it stays inside whole-stage
codegen instead of crossing into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The start vector of an id: component d is the first 8 hex digits of
# md5("<seed>:<side>:<id>:<d>") read as an unsigned integer over 2^32.
SEED_DENOMINATOR = 4294967296.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_vector(side: str, id_col, rank: int, seed: int = 42) -> Column:
    """Deterministic start vector with components uniform on [0, 1).

    ``side`` is 'W' for users and 'H' for movies.  The value depends only on
    (seed, side, id, component), so it is identical on every executor, after
    any repartitioning and in SQL engines that have md5.
    """
    ident = _col(id_col).cast("string")
    prefix = F.lit(f"{int(seed)}:{side}:")
    return F.transform(
        F.sequence(F.lit(0), F.lit(int(rank) - 1)),
        lambda d: F.conv(
            F.substring(F.md5(F.concat(prefix, ident, F.lit(":"), d.cast("string"))), 1, 8),
            16,
            10,
        ).cast("double")
        / F.lit(SEED_DENOMINATOR),
    )


def zero_vector(rank: int) -> Column:
    return F.array_repeat(F.lit(0.0), int(rank))


def dot(a, b) -> Column:
    """Inner product, summed in component order; null if either is null."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def norm(a) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a, b) -> Column:
    """Cosine similarity; null when either vector has zero length."""
    na, nb = norm(a), norm(b)
    return F.when((na > 0) & (nb > 0), dot(a, b) / (na * nb))


def scale(a, s) -> Column:
    s = _col(s) if not isinstance(s, (int, float)) else F.lit(float(s))
    return F.transform(_col(a), lambda x: x * s)


def add_vectors(a, b) -> Column:
    return F.zip_with(_col(a), _col(b), lambda x, y: x + y)


def sub_vectors(a, b) -> Column:
    return F.zip_with(_col(a), _col(b), lambda x, y: x - y)


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_usable_vector(vec, rank: int) -> Column:
    """A stored vector can serve as a model vector: present, of the model's
    rank and with only finite components."""
    v = _col(vec)
    return (
        v.isNotNull()
        & (F.size(v) == F.lit(int(rank)))
        & F.forall(v, lambda x: is_finite(x))
    )
