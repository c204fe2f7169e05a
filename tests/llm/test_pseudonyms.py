"""Pseudonyms of values made up for the tests."""

import re

from roomrate.llm.pseudonyms import check_digit, permute, pseudonymize, replace_all


def test_permutation():
    for size in (1, 2, 7, 100, 257):
        assert sorted(permute(k, size, b"k") for k in range(size)) == list(range(size))


def test_formats_and_links(spark):
    text = "a.34@mail7.example.com, +1 (017) 555-7713, 97.51.17.173; 2024-02-29 4111 1111 1111 1111"
    clean = "1234567812345678 2023-02-30 300.1.1.1 CC BY-NC 4.0."
    new, count = replace_all(text, b"k")
    assert count == 5 and not set(re.split("[,;] ", new)) & set(re.split("[,;] ", text))
    assert re.fullmatch(r"[a-z]\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com, \+1 \(\d{3}\) \d{3}-\d{4}, [\d.]+; "
                        r"\d{4}-\d\d-\d\d \d{4} \d{4} \d{4} \d{4}", new)
    card = new[-19:].replace(" ", "")
    assert check_digit(card[:-1]) == card[-1]
    assert replace_all(clean, b"k") == (clean, 0)
    docs = spark.createDataFrame([(1, text), (1, text), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(map(tuple, pseudonymize(docs, b"k").collect()), key=repr) == [
        (1, new, 5), (1, new, 5), (2, None, 0), (3, "", 0)]


def test_cards_beside_other_numbers():
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004", "3782 822463 10005", "4012888888881881"]
    new = {card: replace_all(card, b"k")[0] for card in cards}
    assert all(card != other for card, other in new.items())
    for card in cards:
        for text in ("{} 12/26", "{} 123", "7 {}", "12 {}-9", "{} 300.1.1.1", "{} 2023-02-30"):
            assert replace_all(text.format(card), b"k") == (text.format(new[card]), 1)
        for other in cards:
            assert replace_all(f"{card} {other}", b"k") == (f"{new[card]} {new[other]}", 2)


def test_all_kinds_side_by_side():
    values = ["a.34@mail7.example.com", "34.b@example.org", "+1 (826) 555-4081", "+1 826 555 4081", "+44 20 7946 0958",
              "190.137.223.204", "2024-02-29", "4111 1111 1111 1111", "4012888888881881"]
    new = {value: replace_all(value, b"k")[0] for value in values}
    assert all(value != other for value, other in new.items())
    for first in values:
        for second in values:
            assert replace_all(f"{first} {second}", b"k") == (f"{new[first]} {new[second]}", 2), (first, second)
    assert replace_all("+1 (826) 555-4081 12/26", b"k") == (new["+1 (826) 555-4081"] + " 12/26", 1)
