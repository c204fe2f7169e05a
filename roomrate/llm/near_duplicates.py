"""Groups of documents whose word shingles are nearly the same.

The join of the corpus with itself is exact for a Jaccard similarity of at least
`numerator / denominator`, up to 64-bit hash collisions:

1. every text becomes the set of its hashed shingles; equal sets are one class;
2. each class posts the signatures that `segments` derives for its size;
3. classes that share a signature are compared, in blocks whose size does not
   depend on how many share it, and each comparison of two blocks returns only as
   many links as it needs to connect what is similar;
4. links are followed to connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrate.llm.components import connected_components
from roomrate.llm.segments import Band, bands_of, plan_bands, signatures
from roomrate.llm.tables import narrow_join, read_table, saved, slices
from roomrate.llm.words import mix, window_hashes, word_hashes

#: Cells in which signatures are counted to tell rare from common ones.
CELL_BITS = 18
#: Postings of one signature that one task takes.
CROWD = 1 << 20
#: Most sets, and most shingles, in one block of a comparison.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 19
#: Shingles compared at once within two blocks.
COLUMNS = 4096


def shingles(data: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all `width`-word shingles; a shorter text is one shingle."""
    words = word_hashes(data or b"", fold_case=True)
    if 0 < len(words) < width:
        return window_hashes(words, len(words)) + np.uint64(len(words))
    return np.unique(window_hashes(words, width))


def _set_id(tokens: np.ndarray) -> int:
    return int(mix(np.array([mix(~tokens).sum() + np.uint64(len(tokens))], np.uint64)).view(np.int64)[0])


def _describe(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(x, width) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()), batch.column(2)],
                ["doc_id", "n_shingles", "set_id", "text_key"])
    return run


def _cell_counts(width: int, bands: list[Band]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in slices(batches):
            found = [np.zeros(0, np.int64)]
            for x in batch.column(0):
                tokens = shingles(x.as_py(), width)
                found += [_cells(signatures(tokens, band)) for band in bands_of(len(tokens), bands)]
            total += np.bincount(np.concatenate(found), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["cell", "n"])
    return run


def _cells(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _post(width: int, bands: list[Band], common: np.ndarray) -> Callable:
    """Of each band's signatures, those that the set posts: the rarest, or all with deletions.

    crowd is 0, or the number of postings in the signature's cell if that is far above the usual;
    such signatures are dealt over several tasks by `deal`.
    """
    usual = np.median(common) if len(common) else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, posted, need = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
            for data in batch.column(0):
                tokens = shingles(data.as_py(), width)
                set_id = _set_id(tokens)
                for band in bands_of(len(tokens), bands):
                    part = signatures(tokens, band)
                    if band.post:
                        part = part[np.lexsort((part, common[_cells(part)]))[:band.post]]
                    posted.append(part)
                    ids.append(np.full(len(part), set_id))
                    need.append(np.full(len(part), band.need, np.int32))
            ids, posted = np.concatenate(ids), np.concatenate(posted)
            crowd = common[_cells(posted)]
            crowd = np.where(crowd > usual + CROWD, crowd, 0)
            deal = np.where(crowd > 0, 1 + ids % np.maximum(crowd // CROWD, 1), 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(posted.view(np.int64)), pa.array(np.concatenate(need)), pa.array(crowd),
                 pa.array(deal)], ["set_id", "signature", "need", "crowd", "deal"])
    return run


def _tokens(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            sets = [shingles(x, width) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["set_id", "tokens"])
    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column, owner = np.cumsum(shared)[column[shared[column]]] - 1, owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total.astype(np.int64)


def _compare(numerator: int, denominator: int) -> Callable:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_id")
        sets = [np.frombuffer(x, np.uint64) for x in group["tokens"]]
        ids, sizes = group["set_id"].to_numpy(), np.array([len(s) for s in sets])
        both = overlaps(sets)
        similar = denominator * both >= numerator * (sizes[:, None] + sizes - both)
        links, todo = [], np.ones(len(sets), bool)
        while todo.any():  # one walk per component; each set is reached by one link
            reached = [int(todo.argmax())]
            todo[reached[0]] = False
            while reached:
                k = reached.pop()
                new = np.flatnonzero(similar[k] & todo)
                todo[new] = False
                links += [(ids[k], ids[x]) for x in new]
                reached += new.tolist()
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def _members(placed: DataFrame, home: DataFrame) -> DataFrame:
    """The sets to compare for each pair of blocks: block, other, set_id.

    Two blocks are compared if they share as many signatures as similar sets must. Where few
    of a block's postings are shared with the other one, only the sets that have enough of
    them take part; otherwise picking sets would cost more than it saves, and all do.
    """
    meet = saved(placed.groupBy("signature", "need", "block").agg(F.count("*").alias("sets")))
    both = meet.join(meet.select("signature", "need", F.col("block").alias("other"),
                                 F.col("sets").alias("others")), ["signature", "need"]).filter(
        "block < other or block = other and sets > 1")
    pairs = both.groupBy("block", "other", "need").agg(
        F.count("*").alias("shared"), F.sum("sets").alias("sets"), F.sum("others").alias("others")).filter(
            "shared >= need")
    sides = F.expr("""explode(array_distinct(array(struct(block as part, sets as postings),
                                                   struct(other as part, others as postings))))""")
    sides = pairs.select("block", "other", "need", sides.alias("side")).select("block", "other", "need", "side.*")
    sizes = home.groupBy(F.col("block").alias("part")).agg(F.count("*").alias("size"))
    sides = saved(sides.join(sizes, "part").withColumn("whole", F.expr("2 * postings > need * size")))

    whole = sides.filter("whole").select("block", "other", "part").distinct().join(
        home.select("set_id", F.col("block").alias("part")), "part")
    few = both.select("signature", "need", "block", "other").join(
        sides.filter("not whole").select("block", "other", "need", "part"), ["block", "other", "need"])
    few = few.join(placed.withColumnRenamed("block", "part"), ["signature", "need", "part"]).groupBy(
        "block", "other", "part", "need", "set_id").count().filter("count >= need")
    columns = ["block", "other", "part", "set_id"]
    members = saved(whole.select(*columns).union(few.select(*columns)).distinct())
    met = members.groupBy("block", "other").agg(
        F.min("part").alias("least"), F.max("part").alias("most"), F.count("*").alias("sets")).filter(
            "sets > 1 and least = block and most = other").select("block", "other")
    return members.join(met, ["block", "other"]).select("block", "other", "set_id")


def _links(docs: DataFrame, sets: DataFrame, classes: DataFrame, bands: list[Band],
           width: int, numerator: int, denominator: int) -> DataFrame:
    repeated = saved(classes.filter("documents > 1").select("set_id", "from_doc", "from_key"))
    copies = narrow_join(sets, repeated, "set_id").filter("not (from_doc <=> doc_id and from_key = text_key)")
    copies = saved(copies.select(F.col("doc_id").alias("copy_doc"), F.col("text_key").alias("copy_key")).distinct())
    texts = narrow_join(docs, copies, F.expr("copy_doc <=> doc_id and copy_key = text_key"), "left_anti").select("data")
    cells = texts.mapInArrow(_cell_counts(width, bands), "cell long, n long").groupBy("cell").agg(
        F.sum("n").alias("n")).toPandas()  # 2 ** CELL_BITS rows at most
    common = np.zeros(1 << CELL_BITS, np.int64)
    common[cells["cell"].to_numpy(np.int64)] = cells["n"]

    # The only shuffle of all postings. What no other set posts ends here.
    posted = texts.mapInArrow(_post(width, bands, common),
                              "set_id long, signature long, need int, crowd long, deal long")
    members = F.count("*").over(Window.partitionBy("signature", "deal"))
    posted = posted.withColumn("members", members).filter("members > 1 or deal > 0")
    posted = saved(posted.select("set_id", "signature", "need", F.greatest("members", "crowd").alias("members")))
    own = Window.partitionBy("set_id", "need")
    posted = saved(posted.withColumn("shared", F.count("*").over(own)).filter("shared >= need").drop("shared"))

    home = saved(posted.groupBy("set_id").agg(F.max(F.struct("members", "signature")).alias("home"))
                 .select("set_id", F.col("home.signature").alias("signature")))
    together = saved(home.groupBy("signature").agg(F.count("*").alias("together")))
    home = saved(narrow_join(home, together, "signature").join(classes, "set_id").select(
        "set_id", "from_doc", "from_key", "signature",
        F.ceil(F.col("together") / F.greatest(F.lit(1), F.least(
            F.lit(BLOCK_SETS), F.floor(BLOCK_SHINGLES / F.pow(2.0, F.ceil(F.log2("n_shingles")))))))
        .alias("parts")).select(
            "set_id", "from_doc", "from_key",
            F.xxhash64("signature", "parts", F.expr("pmod(xxhash64(set_id), parts)")).alias("block")))
    placed = posted.join(home, "set_id").select("set_id", "signature", "need", "block")
    members = saved(_members(placed, home))

    texts = narrow_join(docs, home.select("set_id", "from_doc", "from_key"),
                        F.expr("from_doc <=> doc_id and from_key = text_key"))
    tokens = saved(texts.select("set_id", "data").mapInArrow(_tokens(width), "set_id long, tokens binary"))
    if tokens.count() > home.count():  # rows that repeat both id and text
        tokens = saved(tokens.dropDuplicates(["set_id"]))
    return members.join(tokens, "set_id").groupBy("block", "other").applyInPandas(
        _compare(numerator, denominator), "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, numerator: int = 80,
                          denominator: int = 100) -> DataFrame:
    """Per row of docs: doc_id, n_shingles, component_id and text_key (the text's hash).

    Two documents are linked if their shingles' Jaccard similarity is at least
    numerator / denominator; component_id is the smallest doc_id that links lead
    to, the document's own included. A null or blank text has no shingles and is
    linked with nothing. Rows that repeat a doc_id are kept; they share its text's
    group. Of other columns, none is read.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("data"), F.xxhash64("text").alias("text_key"))
    bands = plan_bands(max(docs.count(), 1), numerator, denominator)
    sets = saved(docs.mapInArrow(_describe(width),
                                 "doc_id long, n_shingles long, set_id long, text_key long"))
    classes = saved(sets.filter("set_id is not null").groupBy("set_id", "n_shingles").agg(
        F.min("doc_id").alias("first_doc"), F.min(F.struct("doc_id", "text_key")).alias("from"),
        F.count("*").alias("documents")).select("*", F.col("from.doc_id").alias("from_doc"),
                                                F.col("from.text_key").alias("from_key")).drop("from"))
    roots = connected_components(_links(docs, sets, classes, bands, width, numerator, denominator))
    groups = classes.join(roots, F.col("set_id") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    first = groups.groupBy("root").agg(F.min("first_doc").alias("component_id"),
                                       F.sum("documents").alias("documents")).filter("documents > 1")
    named = saved(groups.select("set_id", "root").join(first, "root").select("set_id", "component_id"))
    return narrow_join(sets, named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key")


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by four-word shingles at a similarity of 0.85 or more."""
    return near_duplicate_groups(read_table(spark, root, "documents"), 4, 85, 100)
