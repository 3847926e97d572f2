"""What the filters of a corpus leave of repeated rows and missing ids, on made-up documents."""

import collections
import random
import re

import pytest

from pitframe.llm import decontamination, exact_dedup, language, simhash_dedup

#: Made up for the test: copies, a near copy, missing ids and texts, one id with two texts.
LONG = " ".join(f"word{i}" for i in range(400))
ROWS = [(1, "a b c d", "x"), (2, "ab cd", "x"), (3, LONG, "y"), (4, LONG + " end", "y"), (None, "no id here", "z"), (5, None, "z"), (6, "", "z"),
        (7, "one text", "w"), (7, "another one", "w")]


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, simhash_dedup.drop_near_duplicates])
def test_a_batch_that_landed_twice_gives_the_same_documents_as_once(spark, drop):
    once = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    left = [sorted(map(tuple, drop(docs).collect()), key=str) for docs in (once, once.unionByName(once).repartition(3))]
    assert left[0] == left[1] and len(set(left[0])) == len(left[0])
    assert {row[1] for row in left[0]} >= {"a b c d", "no id here", "one text", "another one"}
    assert [row[0] for row in left[0] if row[1] in (None, "")] == [5]


def test_a_dropped_row_does_not_return_by_its_id(spark):
    docs = spark.createDataFrame([(1, "same"), (2, "same"), (2, "other")], "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.drop_exact_duplicates(docs).collect())) == [(1, "same"), (2, "other")]


def plain_quotes(docs, items, length=5, similarity=0.8):
    """Every window of an item's size against the item, by shingles alone."""
    cut = lambda text: [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    runs = lambda words: collections.Counter(tuple(words[i:i + length]) for i in range(max(len(words) - length, 0) + 1))
    found = set()
    for row, (_, text) in enumerate(docs):
        words = cut(text)
        for item, wanted in ((i, cut(t)) for i, t in items):
            for at in range(len(words)) if len(wanted) >= 3 else ():
                window = words[at:at + len(wanted)]
                if len(window) < min(length, len(wanted)):
                    continue
                a, b = runs(window), runs(wanted)
                if (a & b).total() >= similarity * (a | b).total():
                    found.add((row, item))
    return found


def test_quotes_equal_a_plain_search(spark):
    """Made-up items of 3 to 80 words, quoted whole or with changed words, by rows of which some have no id."""
    rng = random.Random(5)
    text = lambda n: [f"w{int(rng.paretovariate(0.6))}" for _ in range(n)]
    items = [(i, text(n)) for i, n in enumerate([3, 4, 4, 5, 6, 9, 15, 20, 30, 40, 60, 80])]
    docs = []
    for _ in range(25):
        for _, words in items:
            quote = list(words)
            for _ in range(rng.randint(0, 3)):
                quote[rng.choice([0, 1, len(quote) - 1, rng.randrange(len(quote))])] = "changed"
            docs.append((rng.choice([None, len(docs)]), " ".join(text(rng.randint(0, 30)) + quote + text(rng.randint(0, 30)))))
    docs += [(None, None), (None, ""), (None, "clean words only"), docs[0], docs[1]]
    items = [(i, " ".join(words)) for i, words in items] + [(90, "w1"), (91, None), (92, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_quotes(docs, items)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_quotes(table, bench).collect()}
    assert found == {(docs[row][0], item) for row, item in expected}
    kept = sorted(map(tuple, decontamination.drop_contaminated(table, bench).collect()), key=str)
    quoting = {row for row, _ in expected}
    assert kept == sorted((doc for row, doc in enumerate(docs) if row not in quoting), key=str) and len(kept) > 3


def test_signs_that_are_no_letters():
    assert not any(map(language.has_letter, ["", "\u00bd \u00b2 \u2460 \u2167 12 _!"])) and language.has_letter("1 \u00e9")
