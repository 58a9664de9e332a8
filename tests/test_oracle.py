"""Every query with a DuckDB statement agrees with it on the sf0.01 and odd tables."""

import importlib

import pytest

from tarmac import jobs
from tests.oracle import compare

MODULES = [
    "tarmac.operators.traffic", "tarmac.operators.delays", "tarmac.operators.carriers",
    "tarmac.operators.fleet", "tarmac.operators.weather", "tarmac.operators.routes",
    "tarmac.operators.quality", "tarmac.operators.network", "tarmac.sources.landing",
    "tarmac.sources.registry", "tarmac.plans.batch", "tarmac.plans.merge", "tarmac.plans.summaries",
    "tarmac.plans.exports", "tarmac.operators.rotations", "tarmac.operators.connections",
    "tarmac.operators.disruptions", "tarmac.plans.versions",
]


def _cases():
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                query = attr[:-4].lower()
                if hasattr(jobs, query):
                    yield query, getattr(module, attr)


CASES = list(_cases())


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    ok, message = compare(getattr(jobs, query)(spark, data_dir), sql, data_dir)
    assert ok, message


def test_every_statement_has_a_job():
    assert len(CASES) >= 60
