"""Merged rating sources against a plain Python version."""

import datetime as dt
import math
import os
import random
import re

import pytest
from blockfactor.sources.merge import merge_sources


def integer(field):
    return int(field) if re.fullmatch(r"[+-]?\d+", field) and -(2**63) <= int(field) < 2**63 else None


def decimal(field):
    value = float(field) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", field) else math.nan
    return value if math.isfinite(value) else None


def date(field):
    try:
        return dt.date.fromisoformat(field) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", field) else None
    except ValueError:
        return None


def plain_merge(loads, lines, files):
    """(merged rows, number of rejected rows and lines)."""
    triples, bad = [], 0
    for user, movie, rating, day in loads:
        if rating is not None and math.isfinite(rating):
            triples.append(("loads", user, movie, rating, day))
        else:
            bad += 1
    for line in lines:
        fields = [x.strip() for x in line.split(",")]
        found = [integer(fields[0]), integer(fields[1]), decimal(fields[2])] if len(fields) == 3 else [None]
        if None not in found:
            triples.append(("uploads", *found, None))
        elif line.strip():
            bad += 1
    for content in files:
        rest = [x for x in content.removeprefix("﻿").split("\n") if x.strip()]
        header = re.fullmatch(r"(\d+):", rest[0].strip()) if rest else None
        for line in rest[1:] if header else rest:
            fields = [x.strip() for x in line.split(",")] + [""] * 3
            found = [integer(fields[0]), decimal(fields[1])]
            if header and None not in found:
                triples.append(("files", found[0], int(header[1]), found[1], date(fields[2])))
            else:
                bad += 1
    merged = {}
    for source, user, movie, rating, day in triples:
        row = merged.setdefault((user, movie), [(dt.date.min, -math.inf), {"loads": 0, "uploads": 0, "files": 0}])
        row[0] = max(row[0], (day or dt.date.min, rating))
        row[1][source] += 1
    return {(*k, r, None if d == dt.date.min else d, *n.values()) for k, ((d, r), n) in merged.items()}, bad


def test_odd_lines_in_any_order(spark):
    # Made up: marks of all sources that are easy to misread.
    loads = [(1, 2, 3.0, dt.date(2020, 1, 1)), (1, 2, None, None), (1, 3, math.nan, None), (5, 5, 1.0, None)]
    lines = ["1,2,5", " 5 ,5, 4 \r", "", "  ", "1,2", "a,2,3", "１,２,4", "1,2,3,2020-01-01"]
    files = ["﻿ 2: \r\n1,4,2020-01-01\r\n1,9,2020-13-01\n\n7,3", "no header\n1,2,2020-01-01", "٣:\n1,2,2021-05-05,x\nx,1", ""]
    want, bad = plain_merge(loads, lines, files)
    rng = random.Random(1)
    for _ in range(2):
        rows = [(str(k), n + 1, x) for k, f in enumerate(files) for n, x in enumerate(f.split("\n"))]
        for part in (loads, lines, rows):
            rng.shuffle(part)
        got = merge_sources(
            spark.createDataFrame(loads, "user_id long, movie_id long, rating double, rated_on date"),
            spark.createDataFrame([(x,) for x in lines], "text string"),
            spark.createDataFrame(rows, "file_name string, line_no long, text string"),
        )
        assert {tuple(r) for r in got.ratings.collect()} == want
        assert got.rejected.count() == bad
