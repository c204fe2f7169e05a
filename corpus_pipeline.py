"""From raw documents to token lists: rate, deduplicate, mix and encode a corpus.

Each stage takes the documents that the stage before kept, and reads further tables of
the corpus from a folder. `run` writes every stage's result to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.llm import exact_duplicates, mixing, near_duplicates, quality, word_pieces
from roomrate.llm.tables import pick_rows, read_table
from roomrate.session import saved, temporary_tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts fail them."""
    with temporary_tables(spark):
        return pick_rows(docs, quality.rate(docs, read_table(spark, sf_dir, "labels")).filter("kept"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The longest document of each group that differs in white space only, then the one with the smallest doc_id.

    Null counts as empty. Of rows that repeat both doc_id and text, one stays.
    """
    with temporary_tables(spark):
        return pick_rows(docs, exact_duplicates.keep_longest(docs).filter("kept"), once=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group whose five-word shingles are 80% the same.

    Texts without words are in no group and stay. Rows that repeat this doc_id all stay.
    """
    with temporary_tables(spark):
        return pick_rows(docs, near_duplicates.near_duplicate_groups(docs).filter("component_id <=> doc_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without words go unless all their source is taken."""
    with temporary_tables(spark):
        return pick_rows(docs, mixing.mix_sources(docs, mixing.rotating_weights(docs)).filter("copies > 0"), "copies")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and token ids of every document; a null text is empty."""
    return word_pieces.tokenize(docs, word_pieces.definition_of())


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), keep=True)
    return docs
