"""Parsers and file round trips on small rows built here, odd ones included."""

import os

import pytest

from blockfactor.operators.model import densify

LINES = [
    (1, "1718,48,4"),
    (2, "1718,48,4.5\r"),
    (3, " 10950 , 1950,4 "),
    (4, "user_id,movie_id,rating"),
    (5, "   "),
    (6, ""),
    (7, "1,2,NaN"),
    (8, "1,,3"),
    (9, "1,2,3,2005-09-06"),
    (10, "1;2;3"),
    (11, "u1718,48,4"),
    (12, "２７９５,１７,３"),
    (13, "1,2"),
    (14, "x" * 3000),
    (15, "99999999999999999999,1,3"),
    (16, "5,6,inf"),
]


def write_files(root, files):
    for name, content in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content.encode("utf-8"))


MOVIE_FILES = {
    "d/mv_1.txt": "1:\n1,5,2005-09-06\n2,4,2005-05-13\n",
    "d/mv_2.txt": "\ufeff2:\r\n3,1,2005-01-01\r\n\r\n4,NaN,2005-01-02\r\n",
    "d/mv_3.txt": "3:\n",
    "d/mv_4.txt": "oops\n5,5,2005-01-01\n",
    "d/mv_1_r2.txt": "1:\n6,2\n\n",
}


def model_rows(spark):
    return spark.createDataFrame(
        [("W", 1, 1, [0.25, 1.5]), ("W", 4, 1, [1.0, -2.0]), ("H", 2, 1, [0.5, 0.125]), ("H", 3, 1, [3.0, 1.0])],
        "side string, id long, n long, vec array<double>",
    )


def test_densify_rejects_ids_below_one(spark):
    bad = spark.createDataFrame([(0, [1.0])], "id long, vec array<double>")
    with pytest.raises(ValueError):
        densify(bad, 1)
