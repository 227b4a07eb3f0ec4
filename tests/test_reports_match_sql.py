"""Every report job equals its reference SQL (run by DuckDB) on the sample
tables and on the odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import importlib
import os

import pytest

from compare import assert_same, data_root, duck_for

#: SQL module -> job modules searched for the job of each ``<NAME>_SQL``.
PAIRS = {
    "fleetlens.plans.cost_sql": ["fleetlens.plans.cost_reports"],
    "fleetlens.plans.collection_sql": ["fleetlens.plans.collection"],
}


def _cases():
    cases = []
    for sql_mod, job_mods in PAIRS.items():
        sql = importlib.import_module(sql_mod)
        for name, text in vars(sql).items():
            if not name.endswith("_SQL") or not isinstance(text, str):
                continue
            job_name = name[:-4].lower()
            for job_mod in job_mods:
                mod = importlib.import_module(job_mod)
                job = getattr(mod, job_name, None)
                if job is not None and getattr(job, "__module__", None) == mod.__name__:
                    cases.append(pytest.param(job, text, id=job_name))
                    break
    return cases


CASES = _cases()
DATASETS = ["sf0.01", "odd"]


def test_every_sql_has_a_job():
    stated = [name for module in PAIRS for name in vars(importlib.import_module(module)) if name.endswith("_SQL")]
    assert stated and sorted(case.id for case in CASES) == sorted(name[:-4].lower() for name in stated)


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    root = os.path.join(data_root(), request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    return root, duck_for(root)


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, dataset, job, sql):
    root, con = dataset
    assert_same(job(spark, root), con, sql)
