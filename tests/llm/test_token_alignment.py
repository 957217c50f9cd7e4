"""Token alignment against encoding each whole text and comparing all token pairs."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from parkledger.llm.token_alignment import MARK, PairHash, aligned_documents, byte_symbols, default_tokenizers, document_alignments

SCHEMA = "doc_id long, text string, n_a string, pair int"
# Made up for the test: white space of all kinds, marks, special-token names and texts that repeat.
TEXTS = [
    "The cat sat on the mat.",
    "the cat sat\non the  mat, don't  it?\n\n\n  Yes\t\tno \t x",
    " leads with a space",
    "\nleads with a line feed",
    "ends with one ",
    "ends with a line feed\n",
    "tab\there \tand\t there\r\nnext\r\n\r\nlast",
    "née Ünïcödé 漢字かな 🙂🙂   wide　space",
    f"holds {MARK} itself",
    "<|endoftext|> and <s> and <0x0A>",
    "a",
    " ",
    "\n",
    "",
    None,
    "12345 67 8,900.00",
    "x" * 3000,
    "word " * 500,
    "The cat sat on the mat.",
]


def whole_alignment(texts):
    """What aligned_documents returns, found for each text by itself."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_level, pieces = default_tokenizers()
    first, second = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
    first.encode_special_tokens = True
    symbols = byte_symbols()
    documents = []
    for text in texts:
        if not text:
            documents.append(None)
            continue
        a = [(i, bytes(symbols[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        names = [(i, second.id_to_piece(i)) for i in second.encode(text)]
        b = [(i, bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace(MARK, " ").encode()) for i, n in names]
        if {b"".join(raw for _, raw in side) for side in (a, b)} != {(" " + text).encode()}:
            documents.append(None)
            continue
        # The token that each byte belongs to, by either tokenizer.
        owners = [[k for k, (_, raw) in enumerate(side) for _ in raw] for side in (a, b)]
        links = [(a[i][0], b[j][0]) for i, j in dict.fromkeys(zip(*owners, strict=True))]
        groups, low = [], (0, 0)
        for here, after in zip(zip(*owners, strict=True), [*zip(*owners, strict=True)][1:] + [(len(a), len(b))], strict=True):
            if here[0] != after[0] and here[1] != after[1]:
                groups.append(tuple([i for i, _ in side[start:stop]] for side, start, stop in zip((a, b), low, after, strict=True)))
                low = after
        documents.append((len(a), len(b), groups, links))
    counts = Counter(pair for found in documents if found for pair in set(found[3]))
    highest = Counter()
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    rows = []
    for found in documents:
        n_a, n_b, groups, links = found or (0, 0, [], [])
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        best = sum(counts[pair] == highest[pair[0]] for pair in links)
        rows.append((n_a, n_b, len(groups), len(links), best, sum(counts[pair] for pair in links), written))
    return rows


@pytest.mark.parametrize("slice_pairs", [4_000_000, 60])
def test_equals_encoding_whole_texts(spark, slice_pairs):
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(TEXTS)], SCHEMA)
    found = aligned_documents(docs.repartition(3), slice_pairs=slice_pairs).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == list(range(len(TEXTS)))
    assert [tuple(r)[1:] for r in found] == whole_alignment(TEXTS)


def test_documents_of_a_table(spark, data_dir):
    found = document_alignments(spark, f"{data_dir}/odd").toPandas().sort_values(["doc_id", "n_a"])
    texts = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").toPandas()
    expected = whole_alignment([t if isinstance(t, str) else None for t in texts["text"]])
    digests = [(*r[:6], hashlib.sha256(r[6].encode()).hexdigest() if r[6] else "") for r in expected]
    rows = sorted((i, *r) for i, r in zip(texts["doc_id"], digests, strict=True))
    assert sorted(map(tuple, found.itertuples(index=False))) == rows


def test_empty_table(spark):
    assert aligned_documents(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_hash_is_minimal_and_tells_unknown_numbers():
    keys = np.random.default_rng(1).choice(2**40, 50_000, replace=False)
    table = PairHash(keys[:40_000])
    places, known = table.find(keys)
    assert known[:40_000].all() and not known[40_000:].any()
    assert sorted(places[:40_000]) == list(range(40_000))
