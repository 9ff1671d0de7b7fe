"""Block-stratified SGD matrix factorization of rating tables on Spark.

The package reads user-movie ratings (typed tables, headerless CSV triples or
per-movie text files), learns user and movie factor vectors with distributed
stochastic gradient descent over a B-by-B block schedule, scores pairs,
tracks reconstruction error and exports the factor matrices.

Layout:

* ``functions``  - column expressions (seeded vectors, dot products, parsing).
* ``sources``    - readers and writers for tables, CSV triples, movie files
  and dense matrices.
* ``operators``  - DataFrame operators: blocking, counting, model snapshots,
  scoring, statistics, approximate summaries.
* ``plans``      - multi-step plans: the SGD training loop, whole file-to-file
  factorization jobs and model evaluation.
* ``streaming``  - Structured Streaming ingest, monitoring and scoring.
* ``jobs``       - named jobs over a folder of input tables.
"""

from blockfactor.params import SGDParams

__all__ = ["SGDParams"]
__version__ = "0.1.0"
