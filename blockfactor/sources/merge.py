"""One training matrix from loaded ratings, uploaded triples and per-movie files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfactor.functions.text import where_parsed
from blockfactor.sources.movie_files import classify_movie_lines
from blockfactor.sources.tables import usable_rating
from blockfactor.sources.triples import parse_triple_lines

SOURCES = ("loads", "uploads", "files")


@dataclass
class MergedRatings:
    """``ratings`` (user_id, movie_id, rating, rated_on, n_loads, n_uploads, n_files)
    and the ``rejected`` rows and lines (source, text, reason)."""

    ratings: DataFrame
    rejected: DataFrame


def merge_sources(loads: DataFrame, uploads: DataFrame, files: DataFrame) -> MergedRatings:
    """The current rating of every pair that any source has.

    loads    (user_id, movie_id, rating, rated_on).
    uploads  (text) lines of ``user,movie,rating``, without a date.
    files    (file_name, line_no, text) lines of per-movie files.

    The latest rating of a pair counts, one without a date being the earliest,
    and of equal dates the higher rating.  So neither the order of the sources nor
    that of their lines matters, and each task reduces its rows before the shuffle.
    """
    lines = parse_triple_lines(uploads.select("text"))
    listed = classify_movie_lines(files, loose_header=True)
    usable = F.col("rating").isNotNull() & usable_rating("rating")
    undated = F.lit(None).cast("date").alias("rated_on")
    triples = (
        loads.where(usable).select(F.lit("loads").alias("source"), "user_id", "movie_id", "rating", "rated_on")
        .union(where_parsed(lines, F.col("status") == "ok").select(F.lit("uploads"), "user_id", "movie_id", "rating", undated))
        .union(where_parsed(listed, F.col("kind") == "good").select(F.lit("files"), "user_id", "movie_id", "rating", "rated_on"))
    )
    latest = F.max(F.struct("rated_on", "rating")).alias("latest")
    counts = [F.count_if(F.col("source") == name).alias(f"n_{name}") for name in SOURCES]
    ratings = triples.groupBy("user_id", "movie_id").agg(latest, *counts).select(
        "user_id", "movie_id", "latest.rating", "latest.rated_on", *(f"n_{name}" for name in SOURCES)
    )
    row = F.to_json(F.struct("user_id", "movie_id", "rating", "rated_on"))
    rejected = (
        loads.where(~usable).select(F.lit("loads").alias("source"), row.alias("text"), F.lit("bad rating").alias("reason"))
        .union(where_parsed(lines, F.col("status") == "bad").select(F.lit("uploads"), "text", "reason"))
        .union(where_parsed(listed, F.col("kind") == "bad").select(F.lit("files"), "line", "reason"))
    )
    return MergedRatings(ratings, rejected)
