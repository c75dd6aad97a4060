"""Every analysis with a SQL statement of its result matches DuckDB on the
test tables, including the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from cartlens.plans import analyses
from tests.compare import assert_same, duck
from tests.conftest import data_dir

DATASETS = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(analyses.ANALYSIS_SQL))
def test_matches_sql(spark, dataset, name):
    folder, con = dataset
    df = getattr(analyses, name)(spark, folder)
    assert_same(df, con, analyses.ANALYSIS_SQL[name])
