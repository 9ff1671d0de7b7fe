"""The whole factorization job: rating files in, dense factor CSVs out.

1. Read the input: a folder of headerless ``user,movie,rating`` CSV files
   or a folder of per-movie files.  A missing path is an error.
2. Quarantine invalid lines (file, line, reason) and, for movie files,
   write the flattened triples as headerless CSV.
3. Train blocked SGD.
4. Write W (one line per user id, ``%.18e``) and H (k lines over all movie
   ids) with zero rows or columns for ids without a vector.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfactor.params import SGDParams
from blockfactor.plans.export import export_h, export_w
from blockfactor.plans.training import FitResult, fit
from blockfactor.session import written
from blockfactor.sources.movie_files import movie_file_triples, read_movie_files
from blockfactor.sources.triples import read_triple_files, write_ratings_csv

FORMATS = ("triples", "movie_files")


@dataclass
class FactorizeOutputs:
    w_path: str
    h_path: str
    quarantine_path: str | None = None
    triples_path: str | None = None


def load_ratings(
    spark: SparkSession, path: str, fmt: str, outputs: FactorizeOutputs
) -> DataFrame:
    """Validated training triples of the input folder, with quarantine."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {fmt!r}")
    try:
        source = read_triple_files(spark, path) if fmt == "triples" else read_movie_files(spark, path)
    except AnalysisException as err:
        raise FileNotFoundError(f"cannot read input path {path}: {err}") from err
    source = written(source, "parsed-lines")  # parsed once for all that follows
    if fmt == "triples":
        parsed = source
        bad = parsed.where(F.col("status") == "bad").select(
            "file_name", F.col("line_no").cast("int").alias("line_no"), "text", "reason"
        )
        good = parsed.where(F.col("status") == "ok").select("user_id", "movie_id", "rating")
    else:
        classified = source
        bad = classified.where(F.col("kind") == "bad").select(
            "file_name", F.col("line_no").cast("int").alias("line_no"), F.col("line").alias("text"), "reason"
        )
        good = movie_file_triples(classified).select("user_id", "movie_id", "rating")
    if outputs.quarantine_path:
        bad.write.mode("overwrite").parquet(outputs.quarantine_path)
    if outputs.triples_path:
        write_ratings_csv(good, outputs.triples_path)
    return good


def factorize(
    spark: SparkSession,
    input_path: str,
    fmt: str,
    outputs: FactorizeOutputs,
    params: SGDParams,
    run_dir: str | None = None,
) -> FitResult:
    """Read, validate, train and export; returns the training result."""
    ratings = load_ratings(spark, input_path, fmt, outputs)
    res = fit(ratings, params, run_dir=run_dir)
    export_w(res.factors, outputs.w_path, params.rank)
    export_h(res.factors, outputs.h_path, params.rank)
    return res
