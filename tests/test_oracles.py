"""Every job against its DuckDB statement over the same Parquet files (normal and odd data)."""

import importlib
import os

import pytest

from tests import compare as C

MODULES = ["activity", "orders", "reports", "sales", "alerts", "ingest", "tables", "streams"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"shoppulse.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, name[:-4].lower()):
                out.append((m, name[:-4].lower()))
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return d, C.duck(d)


@pytest.mark.parametrize("module,job", PAIRS, ids=[f"{m}.{j}" for m, j in PAIRS])
def test_job_matches_sql(spark, dataset, module, job):
    data_dir, con = dataset
    mod = importlib.import_module(f"shoppulse.plans.{module}")
    df = getattr(mod, job)(spark, data_dir)
    C.assert_same(df, con, getattr(mod, job.upper() + "_SQL"))


def test_every_job_has_a_statement():
    assert len(PAIRS) >= 70
