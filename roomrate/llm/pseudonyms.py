"""Pseudonyms for personal numbers, dates and addresses that keep their format.

A value that passes its validation is a number within the values its format allows. A keyed
Feistel network permutes these, so equal values get equal pseudonyms in all documents, and
different ones never share one.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roomrate.llm.tables import read_table, slices

ROUNDS = 8
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
ADDRESS_OR_DATE = r"""
    (?P<email>(?<![\w.+-])[\w.+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b)
  | (?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))
  | (?P<date>(?<![\d-])\d{4}-\d\d-\d\d(?![\d-]))"""
OTHER = re.sub(r"\?P<\w+>", "?:", ADDRESS_OR_DATE)
#: Digit groups that may hold card numbers beside other numbers.
GROUPS = rf"(?<!\d)\d(?:\d|[ -](?!{OTHER})\d){{12,}}+"
#: A phone number of another country than +1, where the number of digits is not fixed.
ABROAD = rf"\+\d{{1,3}}[ ]?\(?\d{{2,4}}\)?(?:(?:[ -](?!{OTHER}))?\d{{2,4}}){{2,4}}(?!\d)"
PATTERN = re.compile(rf"""{ADDRESS_OR_DATE}
  | (?P<phone>\+1[ ]?\(?\d{{3}}\)?[ -]?\d{{3}}[ -]?\d{{4}}(?!\d))
  | (?P<abroad>{ABROAD}) | (?P<groups>{GROUPS})""", re.VERBOSE | re.ASCII)
GROUPS, ABROAD = (re.compile(x, re.VERBOSE | re.ASCII) for x in (GROUPS, ABROAD))
#: How cards are mostly written: in one piece, or in these groups.
USUAL_CARD = re.compile(r"\d+|\d{4}([ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", re.ASCII)


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of 0 .. size - 1; results beyond the range are permuted again."""
    a = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, a)
        for k in range(ROUNDS):
            mixed = hashlib.blake2b(b"%d %d %d" % (k, size, right), key=key, digest_size=16).digest()
            left, right = right, (left + int.from_bytes(mixed)) % a
        value = left * a + right
        if value < size:
            return value


def permute_characters(text: str, key: bytes) -> str:
    """Permute the digits and letters together, each within its kind."""
    kinds = [next((x for x in ALPHABETS if c in x), c) for c in text]
    value, size = 0, math.prod(map(len, kinds))
    for c, kind in zip(text, kinds, strict=True):
        value = value * len(kind) + kind.index(c)
    value, out = permute(value, size, key), []
    for kind in reversed(kinds):
        value, k = divmod(value, len(kind))
        out.append(kind[k])
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The Luhn digit that belongs after these."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def find_cards(run: str) -> list[tuple[int, int]]:
    """Start and end of the valid card numbers in a run of digit groups, in order.

    A card is a stretch of whole groups with 13 to 19 digits that passes the Luhn test. Where
    such stretches overlap, usual layouts go first, then earlier and longer ones.
    """
    groups, found = [m.span() for m in re.finditer(r"\d+", run, re.ASCII)], []
    for k, (start, _) in enumerate(groups):
        digits = ""
        for a, end in groups[k:k + 19]:
            digits += run[a:end]
            if len(digits) > 19:
                break
            if len(digits) > 12 and check_digit(digits[:-1]) == digits[-1]:
                found.append((not USUAL_CARD.fullmatch(run, start, end), start, -end))
    used, cards = bytearray(len(run)), []
    for _, start, end in sorted(found):
        if not any(used[start:-end]):
            used[start:-end] = b"\1" * (-end - start)
            cards.append((start, -end))
    return sorted(cards)


def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The value's pseudonym, or None if it is not valid."""
    if kind == "card":
        new = permute_characters(re.sub(r"\D", "", text)[:-1], key)
        new = iter(new + check_digit(new))
        return re.sub(r"\d", lambda _: next(new), text)
    if kind == "ip":
        parts = [int(x) for x in text.split(".")]
        return ".".join(map(str, permute(int.from_bytes(parts), 2 ** 32, key).to_bytes(4))) \
            if max(parts) < 256 else None
    if kind == "date":
        try:
            day = date.fromisoformat(text).toordinal() - 1
        except ValueError:
            return None
        return date.fromordinal(1 + permute(day, date.max.toordinal(), key)).isoformat()
    start, end = (text.index(" ") if " " in text else 2, len(text)) if kind == "phone" else (0, text.rindex("."))
    return text[:start] + permute_characters(text[start:end], key) + text[end:]


def phone_end(text: str, start: int, end: int) -> int:
    """Where a phone number ends that may have taken in the start of a card."""
    cuts = []
    for gap in re.finditer(r"[ -](?=\d)", text[start:end]):
        cut = start + gap.start()
        groups = ABROAD.fullmatch(text, start, cut) and GROUPS.match(text, cut + 1)
        cards = find_cards(groups[0]) if groups else []
        if cards and cards[0][0] == 0:
            cuts.append((USUAL_CARD.fullmatch(groups[0], *cards[0]) is not None, cut))
    return max(cuts)[1] if cuts else end


def find_values(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of what looks like a personal value; cards are valid ones."""
    end = 0
    while match := PATTERN.search(text, end):
        kind, (start, end) = match.lastgroup, match.span()
        if kind == "groups":
            yield from (("card", start + a, start + b) for a, b in find_cards(match[0]))
        elif kind == "abroad":
            end = phone_end(text, start, end)
            yield "phone", start, end
        else:
            yield kind, start, end


def replace_all(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many there are."""
    parts, done, count = [], 0, 0
    for kind, start, end in find_values(text):
        new = pseudonym(kind, text[start:end], key)
        if new is not None:
            parts += text[done:start], new
            done, count = end, count + 1
    return "".join([*parts, text[done:]]), count


def _replace(key: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            new = [(None, 0) if x is None else replace_all(x, key) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in new], pa.string()),
                 pa.array([n for _, n in new], pa.int64())], ["doc_id", "text", "n_replaced"])
    return run


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Per row of docs: doc_id, the whole text with pseudonyms, and n_replaced; null stays null."""
    return docs.select("doc_id", "text").mapInArrow(
        _replace(key), f"doc_id {dict(docs.dtypes)['doc_id']}, text string, n_replaced long")


def pseudonymize_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with pseudonyms under a key for trial runs; give real corpora a secret one."""
    return pseudonymize(read_table(spark, root, "documents"), b"trial")
