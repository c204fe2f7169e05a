"""Signatures that any two sufficiently similar sets must share.

Sets of 64-bit tokens are compared by the size of their symmetric difference:
two sets of sizes a and b with a Jaccard similarity of at least t differ in at
most (a + b) * (1 - t) / (1 + t) tokens. The token universe is cut into
segments. Differences that number at most d can spoil at most d segments, so
with enough segments some of them agree in both sets (the pigeonhole
principle), exactly or up to one token.

Sizes are grouped into bands, and each band has its own segments. A pair meets
in the band of its larger set, so a set near the top of a band also takes part
in the next one. Per band, `plan_bands` picks the cheaper of two ways:

* subsets: twice as many segments as needed. A set posts only the rarest of its
  segment subsets, in an order that is the same for all sets; the rarest subset
  that two similar sets share is then among those that both of them post.
* deletions: half as many segments, each posted whole and once with every single
  token left out, so that segments that differ in one token still meet.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from roomrate.llm.words import mix

#: Growth of set sizes within a band.
BAND_RATIO = 1.5
#: Share of a set assumed to come from passages that many sets have, when costs are compared.
COMMON_SHARE = 0.5


@dataclass(frozen=True)
class Band:
    low: int          # smallest size in the band
    high: int         # largest size in the band
    partner: int      # smallest size that can be similar to a set of this band
    segments: int
    post: int         # subsets posted by each set; 0: all segments, with deletions
    need: int         # signatures that two similar sets share at least


def _subset_cost(size: float, segments: int, post: int, need: int, sets: int) -> float:
    """Postings of one set, plus the sets it meets because `need` of its posted subsets are common."""
    common = math.exp(-size / segments * (1 - COMMON_SHARE))
    meets = sum(math.exp(math.lgamma(segments + 1) - math.lgamma(k + 1) - math.lgamma(segments - k + 1)
                         + k * math.log(common) + (segments - k) * math.log1p(-common))
                for k in range(segments - post + need, segments + 1))
    return post + sets * meets


def _deletion_cost(size: float, segments: int, sets: int) -> float:
    return size + segments + sets * segments * COMMON_SHARE ** (size / segments - 1)


def plan_bands(sets: int, numerator: int, denominator: int, largest: int = 2 ** 31) -> list[Band]:
    """Bands for a similarity of numerator / denominator among `sets` sets."""
    bands, low = [], 1
    while low <= largest:
        high = max(low, int(low * BAND_RATIO))
        partner = -(-low * numerator // denominator)
        differ = 2 * high * (denominator - numerator) // (denominator + numerator)
        if differ:
            extra, halves, size = differ // 4, differ // 2 + 1, (low + high) / 2
            segments, post = 2 * (differ + 1), differ + 1 + extra
            if differ <= 200 and (_deletion_cost(size, halves, sets)
                                  < _subset_cost(size, segments, post, 1 + extra, sets)):
                bands.append(Band(low, high, partner, halves, 0, 1))
            else:
                bands.append(Band(low, high, partner, segments, post, 1 + extra))
        low = high + 1
    return bands


def _segment_sums(tokens: np.ndarray, band: Band) -> tuple[np.ndarray, np.ndarray]:
    """Per segment of the sorted tokens: the first position after it, and the sum of its tokens."""
    edges = (np.arange(1, band.segments, dtype=np.float64) * (2.0 ** 64 / band.segments))
    ends = np.append(np.searchsorted(tokens, edges.astype(np.uint64)), len(tokens))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens + np.uint64(1)))))
    return ends, np.diff(total[ends], prepend=np.uint64(0))


def _named(sums: np.ndarray, segment: np.ndarray, band: Band) -> np.ndarray:
    return mix(sums + mix(segment.astype(np.uint64) + np.uint64(band.low << 32)))


def signatures(tokens: np.ndarray, band: Band) -> np.ndarray:
    """All signatures of one set (sorted distinct uint64 tokens) in a band."""
    ends, sums = _segment_sums(tokens, band)
    named = _named(sums, np.arange(band.segments), band)
    if band.post:
        return named
    segment = np.searchsorted(ends, np.arange(len(tokens)), side="right")
    return np.concatenate((named, _named(sums[segment] - mix(tokens + np.uint64(1)), segment, band)))


def bands_of(size: int, bands: list[Band]) -> list[Band]:
    """The bands in which a set of this size takes part."""
    return [b for b in bands if b.partner <= size <= b.high]
