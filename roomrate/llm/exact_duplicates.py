"""Exact duplicates by naming blocks of text with integers.

A text without its white space is cut into fixed-size blocks. Equal blocks get the
same integer name, different ones never do. Then adjacent pairs of names are named in
the same way, again and again, until each document has one name. Two documents have
equal names exactly if their texts are equal, whatever their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.llm.tables import narrow_join, read_table, saved

BLOCK_CHARS = 4096


def _fingerprint(block: Column) -> Column:
    return F.xxhash64(block)


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """Names for blocks (fingerprint, block): fingerprint, name, and clash.

    The blocks of one fingerprint, nearly always one, are sorted and numbered on.
    clash holds the block where its fingerprint is not enough to tell it.
    """
    sets = blocks.groupBy("fingerprint").agg(F.sort_array(F.collect_set("block")).alias("blocks"))
    each = sets.select("fingerprint", F.size("blocks").alias("n"), F.explode("blocks").alias("block"))
    return each.select("fingerprint", F.monotonically_increasing_id().alias("name"),
                       F.expr("if(n > 1, block, null)").alias("clash"))


def document_names(docs: DataFrame, fingerprint=_fingerprint) -> DataFrame:
    """Per row of docs its doc_id, length, text_sha256, text_key and an identity (level, name).

    length counts the code points of the original text; text_sha256 is of the text
    without white space. The fingerprint only finds equal blocks fast: it may clash.
    """
    text = F.translate(F.coalesce("text", F.lit("")), " \t\n\x0b\f\r", "")
    cut = F.regexp_extract_all("plain", F.lit("(?s).{1,%d}" % BLOCK_CHARS), F.lit(0))
    docs = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("length"),
                       text.alias("plain"), F.xxhash64("text").alias("text_key"))
    docs = docs.withColumn("blocks", F.when(F.col("plain") == "", F.array(F.lit(""))).otherwise(cut))
    blocks = docs.select(F.explode("blocks").alias("block")).select(
        fingerprint(F.col("block")).alias("fingerprint"), "block")
    names = saved(_name_blocks(blocks))
    clashes = names.filter("clash is not null")

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "length", "text_key",
                       F.sha2("plain", 256).alias("text_sha256"), "blocks")
    rows = saved(rows.withColumn("blocks", F.transform("blocks", lambda b: F.struct(
        fingerprint(b).alias("fingerprint"),
        (b if not clashes.isEmpty() else F.lit(None).cast("string")).alias("block")))))
    parts = rows.select("row", F.posexplode("blocks").alias("place", "b")).select(
        "row", "place", "b.*")
    plain = narrow_join(parts, names.filter("clash is null").select("fingerprint", "name"),
                        "fingerprint").select("row", "place", "name")
    if not clashes.isEmpty():
        clashing = parts.join(clashes.withColumnRenamed("clash", "block"), ["fingerprint", "block"])
        plain = plain.union(clashing.select("row", "place", "name"))

    level, named, parts = 0, [], saved(plain)
    while True:
        pairs = saved(parts.groupBy("row", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right"),
            F.max("place").alias("last")))
        single = pairs.groupBy("row").agg(F.max("last").alias("last")).filter("last = 0")
        named.append(parts.join(single, "row", "left_semi").select(
            "row", F.lit(level).alias("level"), "name"))
        pairs = pairs.join(single, "row", "left_anti")
        if pairs.isEmpty():
            break
        pairs = pairs.withColumn("right", F.coalesce("right", F.lit(-1)))
        names = saved(pairs.groupBy("left", "right").count().select(
            "left", "right", F.monotonically_increasing_id().alias("name")))
        parts = saved(narrow_join(pairs, names, ["left", "right"]).select("row", "place", "name"))
        level += 1
    identity = named[0]
    for more in named[1:]:
        identity = identity.union(more)
    return saved(rows.drop("blocks").join(identity, "row").drop("row"))


def keep_longest(docs: DataFrame, fingerprint=_fingerprint) -> DataFrame:
    """Per row of docs: doc_id, keep_id, group_size, kept, text_sha256 and text_key (the whole text's hash).

    Texts are equal if they are identical without white space; null counts as empty.
    Of equal texts the row with the most code points stays, then the one with the
    smallest doc_id, null first; rows that repeat this doc_id and text all count as kept.
    """
    rows = document_names(docs, fingerprint)
    groups = saved(rows.groupBy("level", "name").agg(
        F.min(F.struct((-F.col("length")).alias("shorter"), "doc_id", "text_key")).alias("best"),
        F.count("*").alias("group_size")).filter("group_size > 1").select(
            "level", "name", "group_size", F.col("best.doc_id").alias("keep_id"),
            F.col("best.text_key").alias("keep_key")))
    return narrow_join(rows, groups, ["level", "name"], "left").select(
        "doc_id", F.expr("if(group_size is null, doc_id, keep_id)").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.expr("group_size is null or (keep_id <=> doc_id and keep_key = text_key)").alias("kept"),
        "text_sha256", "text_key")


def mark_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group with equal text."""
    return keep_longest(read_table(spark, root, "documents"))
