"""Streaming jobs over the landed tables, each run until caught up."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from roomrate import session as S
from roomrate.streaming import jobs as ST
from roomrate.sources.tables import read_table, table_path


def stream_score_responses(spark: SparkSession, root: str) -> DataFrame:
    """The cell cache after streaming every landed score response into it."""
    out = S.work_path(spark, "stream_scores", uuid.uuid4().hex[:8])
    return ST.stream_score_responses(spark, table_path(root, "score_responses"),
                                     read_table(spark, root, "score_cache"), out,
                                     out + "/_checkpoint")


def stream_quote_requests(spark: SparkSession, root: str) -> DataFrame:
    """Quotes of every streamed form submission, one per request id."""
    from roomrate.plans.model_jobs import quote_prices
    out = S.work_path(spark, "stream_quotes", uuid.uuid4().hex[:8])
    return ST.stream_quote_requests(spark, table_path(root, "quote_requests"),
                                    lambda batch: quote_prices(spark, root, batch), out,
                                    out + "/_checkpoint")
