"""Near-copy groups against comparing every pair."""

from __future__ import annotations

import random
import re

from parkledger.llm.components import connected_components
from parkledger.llm.fingerprints import fingerprinted, with_like_documents
from parkledger.llm.near_copies import groups_under_keys, near_copy_groups, without_near_copies


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def expected(rows, size):
    sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return sorted((i, len(sets[i]), group[i], group[i] == i) for i in ids)


def made_up_rows():
    draw = random.Random(9)
    rows = []
    for base in range(25):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([2, 5, 40, 150]))]
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(draw.choice([0, 0, 1, 3])):
                copy[draw.randrange(len(copy))] = f"e{draw.randrange(50)}"
            rows.append((draw.randrange(10**9) * 100 + base, " ".join(copy)))
    return rows + [(7, None), (8, ""), (9, "  \n"), (10, "One Two"), (11, "one  two"), (12, "ÉA b c d e"), (13, "éa b c d e")]


def test_matches_comparing_every_pair(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_copy_groups(docs, words=4).collect())) == expected(rows, 4)


def test_one_of_each_group_stays_with_all_columns(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, component string, kept int")
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [r[0] for r in expected(rows, 5) if r[3]]


def test_fingerprint_bands_find_the_same_links(spark):
    rows = [r for r in made_up_rows() if r[1] and len(r[1]) > 20]
    odd = [(1, "same"), (2, "same"), (3, None), (4, ""), (5, " "), (None, "same"), (None, "alone")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    found = {(r.doc_id, r.n_chars): r.like_id for r in with_like_documents(fingerprinted(docs), docs).collect()}
    assert all(found[i, len(text)] == group for (i, text), (_, _, group, _) in zip(sorted(rows), expected(rows, 5), strict=True))
    assert [found[i, n] for i, n in ((1, 4), (2, 4), (3, 0), (4, 0), (5, 1), (None, 4), (None, 5))] == [1, 1, 3, 3, 5, 1, None]
    nothing = docs.limit(0)
    assert with_like_documents(fingerprinted(nothing), nothing).collect() == []


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 90)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {**{i: 1 for i in range(1, 61)}, 90: 90, 100: 90}


def test_texts_without_words_are_linked_with_nothing_under_a_shared_key(spark):
    docs = spark.createDataFrame([(1, "one"), (2, "two"), (3, " " * 9), (4, "Two"), (5, " " * 12)], "doc_id long, text string")
    groups = groups_under_keys(docs.selectExpr("doc_id", "7L as key"), docs, words=5, percent=80)
    assert {(r.node, r.component) for r in groups.collect()} == {(2, 2), (4, 2)}
