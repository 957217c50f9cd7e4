"""Benchmark passages against a plain edit distance of every probe to every stretch of a text."""

from __future__ import annotations

import random
import re

from parkledger.llm.leaks import EDITS, PROBE, leaked_items, without_leaks


def plain(text):
    return re.sub(r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+", " ", (text or "").upper().lower()).encode()


def closest(probe, text):
    """Edit distance of the probe to the best matching stretch."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(probe):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_finds_what_plain_alignment_finds(spark):
    draw = random.Random(3)

    def prose(n):
        return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(n))

    items = [(i, prose(14)[:PROBE].strip("  ")) for i in range(6)]
    items = [(i, (text + "xyz" * 30)[:PROBE]) for i, text in items]
    rows = [(0, None), (1, ""), (2, prose(60)), (3, "short")]
    for doc_id in range(4, 64):
        passage = list(draw.choice(items)[1])
        for _ in range(draw.choice([0, 1, 3, 4, 5, 9, 30])):
            at = draw.randrange(len(passage))
            passage[at : at + 1] = draw.choice([[], ["q"], [passage[at], "q"]])
        rows.append((doc_id, f"{prose(draw.choice([0, 20]))} {draw.choice([str, str.upper])(''.join(passage))}, {prose(10)}"))
    benchmark = spark.createDataFrame([*items, (90, None), (91, "tiny"), (None, "none")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = {(d, i): e for d, t in rows for i, p in items if (e := closest(plain(p), plain(t))) <= EDITS}
    assert 20 < len(want) < 60
    assert {(r.doc_id, r.item_id): r.edits for r in leaked_items(docs, benchmark).collect()} == want
    clean = without_leaks(docs.selectExpr("*", "1 as leaks", "text as item_id"), benchmark)
    assert clean.columns == ["doc_id", "text", "leaks", "item_id"]
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in rows} - {d for d, _ in want}


def test_long_items_match_by_any_passage_and_empty_tables_work(spark):
    item = " ".join(f"word{i * 37 % 101} of" for i in range(40))
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "see " + item[100:260]), (2, item[100:150])], "doc_id long, text string")
    assert [tuple(r) for r in leaked_items(docs, benchmark).collect()] == [(1, 5, 0)]
    assert leaked_items(docs.limit(0), benchmark).collect() == []
    assert leaked_items(docs, benchmark.limit(0)).collect() == []


def test_capitals_with_accents_cost_no_edits(spark):
    item = "Où était passé l'élève zélé, là-bas à côté de la forêt? Größe, Straße, Fuß; ılık sınıf, İzmir; ÉTÉ et ΛΌΓΟΣ"
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, item.upper()), (2, item.lower().replace("i̇", "i"))], "doc_id long, text string")
    assert sorted(tuple(r) for r in leaked_items(docs, benchmark).collect()) == [(1, 5, 0), (2, 5, 0)]


def test_excerpts_are_found_wherever_they_start(spark):
    draw = random.Random(8)
    item = "".join(draw.choice("abcdefgh ") for _ in range(200)).replace("  ", " a").strip()
    texts = []
    for _ in range(40):
        start = draw.randrange(len(item) - PROBE - 5)
        passage = list(item[start : start + PROBE + draw.randrange(6)])
        for _ in range(draw.choice([0, 0, 2, 4, 6])):
            at = draw.randrange(len(passage))
            passage[at : at + 1] = draw.choice([[], ["q"], [passage[at], "q"]])
        texts.append(f"xyz {''.join(passage)} zyx")
    own = plain(item)
    best = [min(closest(own[i : i + PROBE], plain(text)) for i in range(len(own) - PROBE + 1)) for text in texts]
    want = {i: edits for i, edits in enumerate(best) if edits <= EDITS}
    assert 20 < len(want) < 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert {r.doc_id: r.edits for r in leaked_items(docs, benchmark).collect()} == want
