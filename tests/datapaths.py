"""Locations of the test tables: TEST_DATA_DIR holds sf0.001, sf0.01 and sf0.1."""

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(sf: str = "sf0.001") -> str:
    return os.path.join(data_root(), sf)
