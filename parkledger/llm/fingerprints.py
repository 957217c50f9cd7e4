"""MinHash fingerprints of documents, and how like two fingerprints are.

A document's shingles are all its runs of eight UTF-8 bytes, so short texts
have shingles too. Each of a fixed number of universal hash permutations maps
them to 32-bit values and keeps the smallest; the share of permutations on
which two documents agree estimates the Jaccard similarity of their shingles.

To find like documents, signatures of their lower-cased word shingles are cut
into bands, so neither case nor line breaks keep them apart. Documents that
agree on a whole band are joined, and the Jaccard similarity of their full sets
of these shingles confirms or refutes each link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.llm.near_copies import TUPLE, groups_under_keys, sketches
from parkledger.llm.runtime import prepare_workers, stored
from parkledger.llm.text_arrays import mix

SHINGLE_BYTES = 8
PERMUTATIONS = 64
#: Bands of a signature of word shingles, and the values in each. Two documents at a similarity of 0.8 share none with a chance of about 0.0002.
BANDS, BAND = 16, 4
_BLOCK = 4096
_DRAWS = np.random.default_rng(7).integers(0, 2**32, (2, PERMUTATIONS, 1), dtype=np.uint32)
_FACTORS, _SHIFTS = _DRAWS[0] | np.uint32(1), _DRAWS[1]


def signature(text: bytes) -> np.ndarray:
    """The low 16 bits of the smallest value of each permutation over the text's shingles.

    A text shorter than a shingle is padded to one, so an empty text has a
    signature of its own.
    """
    text = text.ljust(SHINGLE_BYTES, b"\0")
    runs = np.ndarray(len(text) - SHINGLE_BYTES + 1, "<u8", text, strides=(1,))
    least = np.full(PERMUTATIONS, 2**32 - 1, np.uint32)
    for start in range(0, len(runs), _BLOCK):
        values = (mix(runs[start : start + _BLOCK]) >> np.uint64(32)).astype(np.uint32)
        permuted = _FACTORS * values
        permuted += _SHIFTS
        np.minimum(least, permuted.min(axis=1), out=least)
    return least.astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of permutations on which two fingerprints agree."""
    return float(np.mean(a == b))


def edited(text: str, other: str) -> str:
    """The text with its last quarter replaced by as many first characters of another."""
    size = len(text) // 4
    return text[: len(text) - size] + other[:size]


def _sorted_runs(docs: DataFrame) -> DataFrame:
    """Documents in runs of neighbouring ids, each run ending with the first document of the next one.

    Only run numbers and one id per run reach the driver. Columns: run, tail
    (1 for the borrowed last document), doc_id, text.
    """
    spark = docs.sparkSession
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    bounds = docs.approxQuantile("doc_id", [i / count for i in range(1, count)], 0.1 / count)
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    numbered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"))
    if len(splits) > 2:
        numbered = Bucketizer(splits=splits, inputCol="place", outputCol="run").transform(numbered)
    else:
        numbered = numbered.withColumn("run", F.lit(0.0))
    numbered = numbered.select(F.col("run").cast("int").alias("run"), F.lit(0).alias("tail"), "doc_id", "text")
    firsts = [(r.run, r.first) for r in numbered.groupBy("run").agg(F.min("doc_id").alias("first")).orderBy("run").collect()]
    if not firsts:
        return numbered
    before = {run: firsts[i - 1][0] for i, (run, _) in enumerate(firsts)}
    heads = numbered.filter(F.col("doc_id").isin([first for _, first in firsts if first is not None]) | F.col("doc_id").isNull())
    heads = heads.groupBy("run").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "text")).alias("head"))
    moved = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("run")]
    tails = heads.select(moved.alias("run"), F.lit(1).alias("tail"), "head.doc_id", "head.text")
    return numbered.unionByName(tails)


def packed_fingerprints(docs: DataFrame) -> DataFrame:
    """The same as fingerprinted, with digest and fingerprints as bytes."""
    prepare_workers()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = []
            for run, tail, doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                raw = text.encode()
                own, codes = signature(raw), np.frombuffer(hashlib.blake2b(raw, digest_size=16).digest(), np.int64).tolist()
                if kept and kept[0] == run:
                    _, previous_id, previous, previous_own, previous_codes = kept
                    changed = edited(previous, text)
                    data = changed.encode()
                    other = signature(data) if changed != previous else previous_own
                    sha = hashlib.sha256(data).digest()
                    prints = previous_own.tobytes(), other.tobytes(), likeness(previous_own, other), likeness(previous_own, own)
                    rows.append((previous_id, len(previous), sha, *prints, *previous_codes))
                kept = None if tail else (run, doc_id, text, own, codes)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * len(types), types, strict=True)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "text_code", "text_check"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
    runs = _sorted_runs(docs).repartition("run").sortWithinPartitions("run", "tail", F.col("doc_id").asc_nulls_first(), "text")
    schema = "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double, text_code long, text_check long"
    return runs.mapInArrow(compare, schema)


def in_hex(prints: DataFrame) -> DataFrame:
    """Write digest and fingerprints in hex."""
    return prints.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and its edited text, which ends with the start of the next document.

    The next document is the one with the next larger doc_id; after the last
    comes the first. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, text_code and text_check (two
    64-bit hashes of the text). A null text counts as empty; a null doc_id sorts
    before all others; rows with equal ids follow each other by text.
    """
    return in_hex(packed_fingerprints(docs))


def with_like_documents(prints: DataFrame, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Add like_id to the fingerprints of `docs`: the smallest doc_id reachable over links between like documents, itself included.

    Equal texts are linked, and so are texts that share a band and whose sets
    of `words`-word shingles have a Jaccard similarity of at least `percent` of
    100. Only one of all equal texts is compared with others. A row with a null
    doc_id forms no links, and has the like_id of its equals, if any.
    """
    classes = stored(prints.filter("doc_id is not null").groupBy("text_code", "text_check").agg(F.min("doc_id").alias("doc_id")), "classes")
    bands = [F.xxhash64(F.lit(i), F.slice("signature", i * BAND + 1, BAND)) for i in range(BANDS)]
    sketched = sketches(docs, words, BANDS * BAND // (2 * TUPLE)).filter("n_shingles > 0")
    keys = stored(sketched.select("doc_id", F.array(*bands).alias("keys")).join(classes, "doc_id", "left_semi"), "bands")
    groups = groups_under_keys(keys.select("doc_id", F.explode("keys").alias("key")), docs, words, percent)
    ends = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    ends = ends.select("text_code", "text_check", F.coalesce("component", "doc_id").alias("like_id"))
    return prints.join(ends, ["text_code", "text_check"], "left").select(*prints.columns, "like_id")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document, measure how the fingerprint follows an edit, and link like documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return in_hex(with_like_documents(stored(packed_fingerprints(docs), "fingerprints"), docs))
