"""Jobs against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import duckdb
import pytest

from roomrate.plans import cleaning_jobs as CJ
from roomrate.plans.expected_sql import statements

JOBS = {
    "relabel_city_names": CJ.relabel_city_names,
    "dedup_listings_keep_first": CJ.dedup_listings_keep_first,
    "normalize_host_flags": CJ.normalize_host_flags,
    "price_outlier_bounds": CJ.price_outlier_bounds,
    "lump_property_types": CJ.lump_property_types,
}


def _norm(v):
    return round(v, 9) if isinstance(v, float) else v


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf001, name):
    con = duckdb.connect()
    for t in ("listings_raw", "city_names"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    expected = con.execute(statements()[name]).fetchall()
    df = JOBS[name](spark, sf001)
    got = [tuple(r) for r in df.collect()]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=key)
    act = sorted((tuple(_norm(v) for v in r) for r in got), key=key)
    assert len(exp) == len(act)
    assert exp == act
