"""The item vocabulary, on lists made up for the test."""

from roomrate.operators.cleaning import item_vocabulary


def test_first_seen_order_without_sorting_all_items(spark):
    lists = [(3, ["wifi", "pool"]), (1, ["tv", "wifi"]), (2, ["pool", "tv", "gym"]), (4, [])]
    words = item_vocabulary(spark.createDataFrame(lists, "src_order long, amenity_items array<string>"), min_freq=0.5)
    assert [tuple(r)[:3] for r in words.orderBy("first_seen").collect()] == [("tv", 2, 1), ("wifi", 2, 2), ("pool", 2, 3)]
    plan = words._jdf.queryExecution().sparkPlan().toString().splitlines()
    above = [line for line in plan[:next(i for i, line in enumerate(plan) if "Generate" in line)] if "Project" not in line]
    assert "HashAggregate" in above[-1]
