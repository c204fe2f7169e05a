"""Placing documents on shards by weighted draws down a tree.

The shards form a tree of regions, racks and shards. At each level every child draws
a number from the document's hash, divided by the child's weight, and the smallest
wins. A child wins in proportion to its weight, and a change of one child's weight
moves documents only into it or out of it, so that only subtrees whose weights change
see any movement. Capacity that is added as a region of its own takes documents only
into its own shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrate.llm.tables import narrow_join, read_table, saved

#: A shard: region, rack, shard number, weight.
Shard = tuple[str, str, int, float]
#: Rows that are numbered together within a shard.
ROWS_PER_RUN = 100_000


def even_tree(shards: int, racks: int = 2, per_rack: int = 4) -> list[Shard]:
    """Equal shards, in racks of `per_rack` and regions of `racks` racks."""
    return [(f"region{k // (racks * per_rack)}", f"rack{k // per_rack}", k, 1.0) for k in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own."""
    k = 1 + max(s[2] for s in tree)
    return [*tree, (f"added{k}", f"added{k}", k, weight)]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number that the key's draws lead to, level by level from the root."""
    children: dict[str, dict[str, float]] = {}
    for *names, weight in tree:
        for level in range(3):
            path = "/".join(map(str, names[:level + 1]))
            siblings = children.setdefault("/".join(map(str, names[:level])), {})
            siblings[path] = siblings.get(path, 0.0) + weight
    nodes = F.create_map(*(x for parent, weights in children.items() for x in (
        F.lit(parent), F.array(*(F.struct(F.lit(path).alias("path"), F.lit(weight).alias("weight"))
                                 for path, weight in weights.items() if weight > 0)))))

    def draw(child: Column) -> Column:
        """Exponential with the weight as its rate, from the key's hash with the child's path."""
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11) + 0.5) / 2.0 ** 53
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["path"].alias("path"))

    path = F.lit("")
    for _ in range(3):
        path = F.array_min(F.transform(F.element_at(nodes, path), draw))["path"]
    return F.substring_index(path, "/", -1).cast("int")


def place(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """doc_id, size, text_crc32, shard, slot and grown_shard for every row of docs.

    The shard follows from doc_id and the tree alone, so rows that repeat a doc_id
    share it; slot numbers a shard's rows from 0 without gaps. size is the text's UTF-8
    length plus 8 for the id; a null text has none. grown_shard is the shard after one more
    is added by `with_new_region`. Empty tables give an empty result.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = saved(docs.select(
        "doc_id", (F.length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_new_region(tree)).alias("grown_shard")))
    runs = 1 + rows.count() // len(tree) // ROWS_PER_RUN
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(runs)))
    counts = rows.groupBy("shard", "run").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - F.col("count")
    first = saved(counts.select("shard", "run", before.alias("first")))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32")) - 1
    return narrow_join(rows.withColumn("within", within), first, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("first") + F.col("within")).cast("bigint").alias("slot"), "grown_shard")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents on 24 equal shards, and where one more shard would put them."""
    return place(read_table(spark, root, "documents"), even_tree(24))
