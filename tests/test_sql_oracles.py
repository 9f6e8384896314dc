"""Every job that plain SQL can state, compared with DuckDB on the same tables."""

import importlib

import pytest

from tests.oracle import assert_same

MODULES = [
    "adpulse.plans.ad_reports",
    "adpulse.plans.ad_store",
    "adpulse.plans.audience_reports",
    "adpulse.plans.ad_stream",
    "adpulse.plans.click_streams",
    "adpulse.plans.log_reports",
    "adpulse.plans.site_reports",
    "adpulse.plans.visit_reports",
    "adpulse.plans.graph_grid_clusters",
]


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                yield pytest.param(mod_name, attr[:-4].lower(), attr, id=f"{mod_name.rsplit('.', 1)[1]}.{attr[:-4].lower()}")


@pytest.mark.parametrize("mod_name,func,sql_name", list(_cases()))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, mod_name, func, sql_name, which):
    mod = importlib.import_module(mod_name)
    base = f"{data_dir}/{which}"
    assert_same(getattr(mod, func)(spark, base), base, getattr(mod, sql_name))
