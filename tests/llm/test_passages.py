"""Repeated passages against a plain count of every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import types as T

from parkledger.llm.passages import anchors, without_repeats

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    split = [(doc_id, WORDS.findall(text or "")) for doc_id, text in rows]
    seen = Counter(tuple(w[i : i + window]) for _, w in split for i in range(len(w) - window + 1))
    for doc_id, words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        yield doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept


def check(spark, rows, window=35):
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, window))


def test_matches_a_count_of_every_window(spark):
    draw = random.Random(4)
    vocabulary = [f"w{i}é" for i in range(12)] + ["a", "the", "of"]
    shared = [[draw.choice(vocabulary) for _ in range(draw.choice([30, 36, 50, 120]))] for _ in range(8)]
    rows = []
    for doc_id in range(140):
        words = [draw.choice(vocabulary) for _ in range(draw.choice([0, 3, 34, 35, 36, 90, 200]))]
        for _ in range(draw.choice([0, 1, 2])):
            at = draw.randint(0, len(words))
            words[at:at] = draw.choice(shared)[draw.choice([0, 0, 3]) :]
        if draw.random() < 0.2 and words:
            words[draw.randrange(len(words))] = "edited"
        rows.append((doc_id, draw.choice([" ", "\n", "  \t"]).join(words)))
    rows += [(900, rows[5][1]), (901, None), (902, ""), (903, " \n "), (904, "same " * 300), (905, "x" * 70_000 + " y")]
    check(spark, rows)
    check(spark, rows, window=11)


def test_empty_table(spark):
    check(spark, [])


def test_rows_that_repeat_an_id_are_documents_of_their_own(spark):
    shared = " ".join(f"w{i}" for i in range(40))
    check(spark, [(1, "a " + shared), (1, shared), (1, "b"), (1, shared), (2, "c " * 3 + shared + " d")])
    [row] = without_repeats(spark.createDataFrame([(None, "one two")], "doc_id long, text string")).collect()
    assert row.kept_text == "one two"


def test_anchors_are_shuffled_without_the_hashes_of_their_windows(spark):
    # A text made up for the test.
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(200)))], "row long, text string")
    found = anchors(docs, 35)
    assert not [field.name for field in found.schema if isinstance(field.dataType, T.ArrayType)]
    assert found.agg({"windows": "sum"}).first()[0] == 200 - 35 + 1
