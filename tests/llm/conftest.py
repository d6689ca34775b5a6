import os

import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """Builds a small table from tuples: rows("a long, b string", (1, "x"), ...)."""
    return lambda schema, *values: spark.createDataFrame(list(values), schema)


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
