"""Typing and integrity jobs match DuckDB SQL on the test tables."""

from __future__ import annotations

import pytest

from cartlens.plans import validation
from tests.compare import assert_same, duck
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def dataset(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(validation.VALIDATION_SQL))
def test_matches_sql(spark, dataset, name):
    folder, con = dataset
    df = getattr(validation, name)(spark, folder)
    assert_same(df, con, validation.VALIDATION_SQL[name])
