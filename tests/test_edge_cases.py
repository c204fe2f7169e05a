"""Edge cases of tests, encodings and parsing, on small rows made up for them."""

import pytest
from pyspark.sql import functions as F

from roomrate.functions import distributions
from roomrate.functions.parsing import item_list
from roomrate.ml.design import fit_linear_design, fit_tree_design
from roomrate.operators.grid import parse_responses
from roomrate.plans.stats_jobs import anova, tukey_hsd, welch_test


@pytest.mark.parametrize("text, names", [
    ('["A", " b "]', ["a", "b"]), ("['x']", ["x"]), ('["a"] junk', []), ('["a"], ["b"]', []), ("[]", []),
    ('{"a": 1}', []), ("", []), (None, []), ('["a", null]', ["a", "none"])])
def test_item_list_must_end_with_its_bracket(spark, text, names):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(item_list("t")).first()[0] == names


def test_response_body_must_be_one_object(spark):
    bodies = ['{"status": 1, "transit": {"score": 3}}', '{"status": 1} x', '{"status": 1', "[1]", None, ""]
    df = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "response_id long, body string").selectExpr(
        "*", "0L AS lat_cell", "0L AS lon_cell", "timestamp '2026-01-01' AS requested_at", "200L AS http_status")
    found = {r.response_id: r.parse_ok for r in parse_responses(df).collect()}
    assert found == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False}


def test_constant_groups_have_no_effect_size(spark):
    df = spark.createDataFrame([(1, 5.0, "c")] * 3 + [(0, 5.0, "c")] * 3 + [(1, 5.0, "one")],
                               "f int, v double, city string")
    rows = {r.scope: r for r in welch_test(df, "v", "f", "city").collect()}
    assert rows["c"].cohens_d == 0 and rows["c"].t is None and rows["one"].cohens_d is None


def test_one_group_has_no_f_and_no_pairs(spark):
    df = spark.createDataFrame([("chi", 1.0), ("chi", 2.0)], "g string, v double")
    row = anova(df, "v", "g", "t").first()
    assert (row.k, row.f, row.p) == (1, None, None)
    assert tukey_hsd(df, "v", "g", "t").isEmpty()


def test_studentized_range_has_one_formula():
    values = [distributions.studentized_range_cdf(3.5, 3, df) for df in (49_999, 50_001, 10 ** 9)]
    assert values[0] == pytest.approx(values[1], abs=1e-7) and values[2] == pytest.approx(values[0], abs=1e-4)
    assert distributions.studentized_range_quantile(0.95, 3, 10) == pytest.approx(3.877, abs=2e-3)


def test_every_design_column_has_its_name(spark):
    """room has three values, kind two, and group was dropped because it has none."""
    df = spark.createDataFrame([(float(k), "abc"[k % 3], "xy"[k % 2]) for k in range(12)],
                               "n double, room string, kind string")
    design = fit_linear_design(df, ["n"], ["room", "kind", "group"])
    assert design.feature_names == ["n", "room=a", "room=b", "room=c", "kind=x", "kind=y", "group=Unknown"]
    new = spark.createDataFrame([(0.0, "b", "new")], df.schema)
    assert design.transform(new).first()["features"].toArray()[1:].tolist() == [0, 1, 0, 0, 0, 1]
    trees = fit_tree_design(df, ["n"], ["room", "kind", "group"])
    assert trees.transform(new).first()["features"].toArray().tolist() == [0, 1, -1, 0]
