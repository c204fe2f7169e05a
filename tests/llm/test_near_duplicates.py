"""Near-duplicate groups against a comparison of all pairs, on texts made up for the tests."""

import numpy as np
import pytest

from roomrate.llm import near_duplicates


def made_up_texts():
    """Edited copies of a few texts, and texts that share only a long passage."""
    rng = np.random.default_rng(3)
    passage = [f"common{k}" for k in range(60)]
    texts = []
    for group in range(12):
        base = [f"g{group}w{k}" for k in range(int(rng.integers(20, 300)))]
        for copy in range(9):
            words = list(base)
            for place in rng.integers(0, len(words), copy // 2):
                words[place] = f"edit{rng.integers(10 ** 6)}"
            texts.append(" ".join(words))
    texts += [" ".join([*passage, *(f"own{k}x{j}" for j in range(40))]) for k in range(40)]
    return texts


def groups_by_all_pairs(texts, width, numerator, denominator):
    sets = [{tuple(w[i:i + width]) for i in range(len(w) - width + 1)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if denominator * len(sets[a] & sets[b]) >= numerator * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("block_sets", [3, near_duplicates.BLOCK_SETS])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block_sets):
    """Small blocks spread each group over many comparisons, which must not lose a link."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block_sets)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, 5, 80, 100).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == groups_by_all_pairs(texts, 5, 80, 100)
