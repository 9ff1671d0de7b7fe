"""Column expressions shared by the operators; all run inside the JVM."""

from blockfactor.functions.vectors import (
    add_vectors,
    cosine,
    dot,
    is_usable_vector,
    norm,
    scale,
    seeded_vector,
    zero_vector,
)

__all__ = [
    "add_vectors",
    "cosine",
    "dot",
    "is_usable_vector",
    "norm",
    "scale",
    "seeded_vector",
    "zero_vector",
]
