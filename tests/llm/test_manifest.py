"""The hash tree against a plain one built level by level."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from roomrate.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and per leaf the joined siblings before and after its path at each level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = nodes[i - i % fanout:i - i % fanout + fanout]
            proofs[k].append(("".join(run[:i % fanout]), "".join(run[i % fanout + 1:])))
        nodes = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_trees_equal_plain_ones(spark, fanout):
    sizes = {None: 1, "de": 2, "en": 700, "es": 257, "é": 5}
    rows = [(k, name, sha(f"{name}{k}")) for name, n in sizes.items() for k in range(n)]
    random.Random(1).shuffle(rows)
    got = manifest.build(spark.createDataFrame(rows, "k int, tree string, digest string"), ["k"], fanout).collect()
    trees = {name: plain_tree([sha(f"{name}{k}") for k in range(n)], fanout) for name, n in sizes.items()}
    root, upper = plain_tree([top for top, _ in trees.values()], fanout)
    assert len(got) == len(rows)
    for r in got:
        top, proofs = trees[r["tree"]]
        assert (r["subroot"], r["root"]) == (top, root)
        assert [tuple(s) for s in r["siblings"]] == proofs[r["k"]] + upper[list(trees).index(r["tree"])]


def documents(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.withColumn("received", F.struct(*manifest.FIELDS))


ROWS = [(1, "a", "en", 3, "one", "x", 1), (2, None, None, None, None, None, None), (None, "a", "en", 0, "", "x", 2),
        (3, "é", "en", 9, "x" * 100_000, "y", 3), (3, "é", "en", 9, "x" * 100_000, "y", 3)]


def test_changed_rows_fail(spark):
    docs = documents(spark, ROWS)
    assert all(r["verified"] for r in manifest.check_copy(docs).collect())
    changed = docs.withColumn("received", F.expr(
        "if(doc_id = 1, named_struct('doc_id', doc_id, 'source', source, 'lang', lang, 'n_chars', n_chars, "
        "'text', 'two'), received)"))
    got = {r["doc_id"]: r for r in manifest.check_copy(changed).collect()}
    assert [k for k, r in got.items() if not r["verified"]] == [1]
    assert got[1]["leaf"] == leaf(ROWS[0][:5]) and got[2]["leaf"] == sha("1:2", "-", "-", "-", "-")


def test_one_row_and_none(spark):
    one, = manifest.check_copy(documents(spark, ROWS[:1])).collect()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"]
    assert one["proof_sha256"] == sha()
    assert manifest.check_copy(documents(spark, [])).count() == 0
