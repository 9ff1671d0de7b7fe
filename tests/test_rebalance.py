"""Relabelled users and movies keep all training blocks under their bound."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blockfactor.jobs import ratings as jobs
from blockfactor.operators.rebalance import choose_num_blocks, least_largest_block, rebalance
from blockfactor.sources.tables import training_ratings
from datapaths import tables

SCHEMA = "user_id long, movie_id long, rating double"


def check(pairs, found):
    """``found`` has (side, id, label) rows and the number of blocks."""
    rows, blocks = found
    labels = {(side, key): label for side, key, label in rows}
    assert len(labels) == len(rows) == len({u for u, _ in pairs}) + len({m for _, m in pairs})
    assert len({(side, label) for (side, _), label in labels.items()}) == len(labels) and min(labels.values()) >= 1
    most = [max(Counter(x).values()) for x in ([u for u, _ in pairs], [m for _, m in pairs], pairs)]
    assert blocks == choose_num_blocks(len(pairs), *most)
    sizes = Counter((labels["user", u] % blocks, labels["movie", m] % blocks) for u, m in pairs)
    assert max(sizes.values()) <= 1.5 * least_largest_block(blocks, len(pairs), *most)
    return sizes


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_blocks_of_the_rating_table(spark, folder):
    pairs = [tuple(r) for r in training_ratings(spark, tables(folder)).select("user_id", "movie_id").collect()]
    rows = jobs.block_rebalance(spark, tables(folder)).collect()
    check(pairs, ([(r.side, r.id, r.label) for r in rows], rows[0].num_blocks))


def test_skewed_ids_and_the_report(spark):
    rng = random.Random(2)
    # All ids share a stride, one movie has a third of the rows and one pair repeats.
    pairs = [(10 * int(rng.paretovariate(0.7)), 10 * rng.choice([1, rng.randrange(1, 200), rng.randrange(1, 200)])) for _ in range(6000)]
    pairs += [(70, 30)] * 150
    found = rebalance(spark.createDataFrame([(u, m, 1.0) for u, m in pairs], SCHEMA))
    sizes = check(pairs, ([tuple(r) for r in found.labels.collect()], found.num_blocks))
    blocks = found.num_blocks
    old = Counter((u % blocks, m % blocks) for u, m in pairs)
    for row in found.strata.collect():
        for name, counts in (("before", old), ("after", sizes)):
            assert row[name] == max([n for (u, m), n in counts.items() if (u - m) % blocks == row.stratum], default=0)
    assert found.strata.count() == blocks


def test_single_rating_and_empty_table(spark):
    one = rebalance(spark.createDataFrame([(5, 6, 1.0)], SCHEMA))
    assert one.num_blocks == 1 and one.labels.select(F.min("label"), F.count("*")).first() == (1, 2)
    assert rebalance(spark.createDataFrame([], SCHEMA)).labels.collect() == []
