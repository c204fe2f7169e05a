"""A stream that is stopped between two writes, and tables that lack whole columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roomrate import config
from roomrate.ml.features import fit_linear_scaler
from roomrate.plans import profile_jobs, stats_jobs
from roomrate.sources.tables import read_table, table_path
from roomrate.streaming import jobs


def test_stopped_batch_repeats_nothing(spark, sf001, tmp_path, monkeypatch):
    cache, responses = read_table(spark, sf001, "score_cache"), table_path(sf001, "score_responses")
    whole = jobs.stream_score_responses(spark, responses, cache, f"file://{tmp_path}/a", f"file://{tmp_path}/a-log")

    def fail(*_):
        raise OSError("stopped")

    out = f"file://{tmp_path}/b"
    with monkeypatch.context() as patch:
        patch.setattr(jobs.S, "write_text", fail)
        with pytest.raises(Exception, match="stopped"):
            jobs.stream_score_responses(spark, responses, cache, out, out + "-log")
    again = jobs.stream_score_responses(spark, responses, cache, out, out + "-log")
    assert again.exceptAll(whole).isEmpty() and whole.exceptAll(again).isEmpty()
    rejected = [jobs.VersionedTable(spark, f"file://{tmp_path}/{x}/added", "").rejected() for x in "ab"]
    assert rejected[0].count() == rejected[1].count() == rejected[1].select("response_id").distinct().count() > 0


def test_columns_that_cleaning_dropped(spark, monkeypatch):
    rows = spark.createDataFrame([(k, float(k % 7), float(k)) for k in range(30)], "id long, beds double, price_usd double")
    monkeypatch.setattr(profile_jobs, "enriched_listings", lambda *_: rows)
    monkeypatch.setattr(stats_jobs, "enriched_listings", lambda *_: rows)
    report = profile_jobs.scale_report(spark, "").collect()
    assert [r["column_name"] for r in report] == profile_jobs.SCALE_COLUMNS and {r["rows"] for r in report} == {0}
    n = len(stats_jobs.CORR_MATRIX_COLUMNS)
    assert stats_jobs.correlation_matrix(spark, "").filter(F.col("r").isNull()).count() == n * n
    scaler = fit_linear_scaler(rows, config.SCALER_COLUMNS)
    assert [r[0] for r in scaler.rows()] == config.SCALER_COLUMNS


def test_batches_do_not_read_the_cache(spark, sf0001, tmp_path, monkeypatch):
    plans, replace = [], jobs.VersionedTable.replace

    def spy(table, df, *rest):
        plans.append(df._jdf.queryExecution().toString())
        replace(table, df, *rest)

    monkeypatch.setattr(jobs.VersionedTable, "replace", spy)
    cache, out = read_table(spark, sf0001, "score_cache"), f"file://{tmp_path}/out"
    table = jobs.stream_score_responses(spark, table_path(sf0001, "score_responses"), cache, out, out + "-log")
    assert plans and not any("score_cache" in p or "LeftAnti" in p for p in plans)
    cells = ["lat_cell", "lon_cell"]
    assert table.join(cache, cells, "left_semi").count() == cache.count() < table.count()
