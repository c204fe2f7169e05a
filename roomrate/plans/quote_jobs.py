"""Quote jobs: locate and complete form submissions, price them with the
saved models, and list comparable listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomrate.operators import quotes as Q
from roomrate.plans.stages import clean_listings as clean_stage
from roomrate.sources.tables import read_table


def _located(spark: SparkSession, root: str) -> DataFrame:
    req = Q.accepted_requests(read_table(spark, root, "quote_requests"))
    return Q.locate_requests(req, clean_stage(spark, root).table)


def locate_quote_requests(spark: SparkSession, root: str) -> DataFrame:
    return _located(spark, root).select("request_id", "city", "neighbourhood", "latitude",
                                        "longitude", "located_by")


def complete_quote_requests(spark: SparkSession, root: str) -> DataFrame:
    return Q.complete_requests(_located(spark, root))


def rejected_quote_requests(spark: SparkSession, root: str) -> DataFrame:
    return Q.rejected_requests(read_table(spark, root, "quote_requests"))
