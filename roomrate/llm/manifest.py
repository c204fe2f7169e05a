"""A hash tree over the documents, with a proof for each of them.

Every document is a leaf. The leaves of one language form a tree, and the roots of these
trees form another one, whose root stands for the whole table. The hashes that a document's
path to the root needs are its proof: whoever has the root can check a copy of the
document with them alone.

Levels are computed by windows over the leaves in their order. The row of a node's first
leaf stands for the node, so its siblings lie at fixed distances before and behind it. One pass
climbs several levels within short runs of rows; the next one goes on with one row per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrate.operators.positions import with_positions
from roomrate.session import saved

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Rows that a pass looks at together, as a power of two.
RUN_BITS = 8


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its UTF-8 length, a colon and its value; '-' for null."""
    texts = [x.cast("string") for x in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in texts)), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _placed(rows: DataFrame, order: list[str], fanout: int) -> DataFrame:
    """rows with place (from 0, in their tree) and levels (of the tree above the row)."""
    powers = F.array(*(F.lit(fanout ** k).cast("bigint") for k in range(62) if fanout ** k < 1 << 62))
    levels = F.aggregate(powers, F.lit(0), lambda n, p: n + (F.col("total") > p).cast("int"))
    return with_positions(rows, "tree", order).withColumn("levels", levels).drop("total")


def _climb(nodes: DataFrame, fanout: int, depth: int) -> DataFrame:
    """nodes with run, top (the node above the run, in its first row) and siblings up to there."""
    order = Window.partitionBy("tree", "run").orderBy("place")
    nodes = nodes.withColumns({"run": F.floor(F.col("place") / fanout ** depth), "top": F.col("digest")})
    for level in range(depth):
        step = fanout ** level
        slot = F.floor(F.col("place") / step) % fanout
        is_node = (F.col("place") % step == 0) & (F.col("levels") > level)
        before = [F.when(slot >= k, F.lag("top", k * step).over(order)) for k in range(fanout - 1, 0, -1)]
        after = [F.when(slot + k < fanout, F.lead("top", k * step).over(order)) for k in range(1, fanout)]
        before, after = (F.concat(*(F.coalesce(x, F.lit("")) for x in side)) for side in (before, after))
        nodes = nodes.withColumns({"before": before, "after": after}).withColumns({
            f"level{level}": F.when(is_node, F.struct("before", "after")),
            "top": F.when(is_node & (slot == 0), F.sha2(F.concat("top", "after"), 256))
                    .when(F.col("levels") <= level, F.col("top"))})
    here = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = [f"level{k}" for k in range(depth)]
    nodes = nodes.withColumns({x: F.last(x, ignorenulls=True).over(here) for x in levels})
    return nodes.withColumn("siblings", F.filter(F.array(*levels), lambda x: x.isNotNull())).drop(
        "before", "after", *levels)


def _ascend(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The passes up to the roots of all trees, and these roots: tree, place (0), digest."""
    depth, passes = max(1, RUN_BITS // (fanout - 1).bit_length()), []
    while True:
        passes.append(saved(_climb(nodes, fanout, depth)))
        nodes = passes[-1].filter(F.col("place") % fanout ** depth == 0).select(
            "tree", F.col("run").alias("place"), F.col("top").alias("digest"),
            F.greatest(F.col("levels") - depth, F.lit(0)).alias("levels"))
        if nodes.filter("levels > 0").isEmpty():
            return passes, nodes.drop("levels")


def _descend(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The rows of the first pass, with the siblings and further columns of the nodes above them."""
    for nodes in reversed(passes):
        above = tops.drop("digest").withColumnsRenamed({"place": "run", "siblings": "above"})
        tops = nodes.drop("top", "levels").join(above, ["tree", "run"]).withColumn(
            "siblings", F.concat("siblings", "above")).drop("above", "run")
    return tops


def build(leaves: DataFrame, order: list[str], fanout: int = 2) -> DataFrame:
    """leaves with subroot (of their tree), root (of all trees) and siblings, from the leaf upwards.

    leaves has the columns tree (null is a tree of its own and the first one), digest and those
    of order, by which the leaves of a tree ascend, null first; ties go by digest. Every `fanout` nodes
    in a row get a parent, the last ones of a level also if they are fewer. An empty table gives an
    empty result.
    """
    nodes = _placed(leaves.withColumn("tree", F.struct("tree")), [*order, "digest"], fanout)
    passes, subroots = _ascend(nodes, fanout)
    trees = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest")
    upper, root = _ascend(_placed(trees, ["name"], fanout), fanout)
    empty = F.array().cast("array<struct<before:string,after:string>>")
    subroots = _descend(upper, root.select("tree", "place", "digest", F.col("digest").alias("root"),
                                           empty.alias("siblings")))
    subroots = saved(subroots.select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"),
                                     "digest", F.col("digest").alias("subroot"), "root", "siblings"))
    return _descend(passes, subroots).drop("place").withColumn("tree", F.col("tree.tree"))


def check_copy(docs: DataFrame) -> DataFrame:
    """Per row of docs: doc_id, leaf, subroot, root, proof_sha256, folded_root and verified.

    docs has the columns of FIELDS and received, a struct of the same fields as they are in a
    copy of the table. verified tells whether the copy's row and the document's siblings
    still give the root; proof_sha256 is the hash of these siblings. Rows may repeat; nulls are
    values like others. Other columns are not read.
    """
    leaves = saved(docs.select(
        "doc_id", F.col("lang").alias("tree"), leaf_digest(*map(F.col, FIELDS)).alias("digest"),
        leaf_digest(*(F.col("received")[x] for x in FIELDS)).alias("received")))
    joined = F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), "")
    folded = fold(F.col("received"), F.col("siblings"))
    return build(leaves, ["doc_id"]).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(joined, 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))
