"""Language of a text by a convolutional network over its bytes.

The network looks at windows of a fixed number of bytes. Filters of several
widths slide over each window; each filter keeps its strongest response, and a
softmax layer turns these into a probability for each language. A text's
languages are the mean over all its windows.

A filter of width w is a sum of w table look-ups, one per byte, so applying it
to a whole text is a few array passes. The network is trained here, in numpy,
on a bounded sample of labelled texts.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkledger.llm.runtime import prepare_workers
from parkledger.llm.text_arrays import slices

LOG = logging.getLogger(__name__)

WINDOW = 128
WIDTHS, FILTERS = (2, 3, 4), 16
#: Labelled texts to learn from at most, for each language.
SAMPLE = 400
#: Windows to learn from at most, for each text.
WINDOWS = 64
UNDETERMINED = "und"

#: Bytes as the network sees them: letters of either case alike, digits alike, other ASCII signs alike.
_SEEN = np.arange(256, dtype=np.uint8)
_SEEN[: ord("A")] = _SEEN[ord("Z") + 1 : ord("a")] = _SEEN[ord("z") + 1 : 128] = 32
_SEEN[ord("0") : ord("9") + 1] = 48
_SEEN[ord("A") : ord("Z") + 1] += 32


class Network:
    """Filter tables per width, and the softmax layer over all filters."""

    def __init__(self, languages: list[str], seed: int = 5):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [draw.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.out = draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter in each window, at least 0, and where it stands."""
        strongest, places = [], []
        for table in self.tables:
            span = WINDOW - len(table) + 1
            total = table[0][windows[:, :span]]
            for i in range(1, len(table)):
                total += table[i][windows[:, i : i + span]]
            place = total.argmax(axis=1)
            places.append(place)
            strongest.append(np.take_along_axis(total, place[:, None], 1)[:, 0])
        return np.maximum(np.concatenate(strongest, axis=1), 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        scores = self.responses(windows)[0] @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, turns: int = 1500, batch: int = 64, rate: float = 0.005, seed: int = 6) -> None:
        """Fit to labelled windows by stochastic gradient descent with Adam steps."""
        draw = np.random.default_rng(seed)
        weights = [*self.tables, self.out, self.bias]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        members = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        for turn in range(1, turns + 1):
            chosen = np.concatenate([draw.choice(m, batch // len(members) + 1) for m in members])
            seen, wanted = windows[chosen], labels[chosen]
            found, places = self.responses(seen)
            scores = found @ self.out + self.bias
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(wanted)), wanted] -= 1
            error /= len(wanted)
            back = (error @ self.out.T) * (found > 0)
            slopes = []
            for k, table in enumerate(self.tables):
                slope, own = np.zeros_like(table), back[:, k * FILTERS : (k + 1) * FILTERS]
                for i in range(len(table)):
                    np.add.at(slope[i], (np.take_along_axis(seen, places[k] + i, 1), np.arange(FILTERS)), own)
                slopes.append(slope)
            slopes += [found.T @ error, error.sum(axis=0)]
            for w, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                w -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some texts, the last of each filled up with spaces, and how many each text has."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    firsts = np.cumsum(counts) - counts
    windows = np.full(int(counts.sum()) * WINDOW, 32, np.uint8)
    windows[np.arange(len(data)) + np.repeat(firsts * WINDOW - offsets[:-1], sizes)] = _SEEN[data]
    return windows.reshape(-1, WINDOW), counts


def drawn_windows(text: Column, most: int = WINDOWS) -> Column:
    """The text, or `most` of its windows if it has more. They are drawn by hash from the whole text and stay in order."""
    places = F.sequence(F.lit(0), F.greatest(F.ceil(F.length(text) / WINDOW), F.lit(1)).cast("int") - 1)
    drawn = F.slice(F.array_sort(F.transform(places, lambda i: F.struct(F.xxhash64(i).alias("draw"), i.alias("place")))), 1, most)
    kept = F.transform(F.array_sort(F.transform(drawn, lambda d: d["place"])), lambda i: F.substring(text, i * WINDOW + 1, F.lit(WINDOW)))
    return F.when(F.length(text) <= most * WINDOW, text).otherwise(F.array_join(kept, ""))


def trained_network(labelled: DataFrame, sample: int = SAMPLE) -> Network | None:
    """A network trained on up to `sample` texts of each language; None without labelled texts.

    The texts are those with the smallest hashes, so the same table always
    gives the same sample. Only the sample reaches the driver, with at most
    WINDOWS windows of each text.
    """
    known = labelled.filter("lang is not null and length(text) > 0")
    draw = F.xxhash64("text")
    counts = {r.lang: r.texts for r in known.groupBy("lang").agg(F.approx_count_distinct(draw).alias("texts")).collect()}
    if not counts:
        return None
    # Thin out by hash before ranking, so that the window sorts a few samples' worth of texts. Copies share a hash, so they do not count.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 4 * sample / n))])
    texts = known.filter(F.pmod(draw, F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])
    texts = texts.select("lang", draw.alias("draw"), drawn_windows(F.col("text")).alias("text")).dropDuplicates(["lang", "draw"])
    ranked = texts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))).filter(F.col("rank") <= sample)
    rows = sorted(ranked.select("lang", "draw", "text").collect())
    languages = sorted({r.lang for r in rows})
    if not languages:
        return None
    network = Network(languages)
    texts = pa.array([r.text for r in rows])
    windows, labels = [], []
    for row, data, offsets in slices(texts):
        cut, counts = windows_of(data, offsets)
        windows.append(cut)
        labels.append(np.repeat([languages.index(r.lang) for r in rows[row : row + len(counts)]], counts))
    network.train(np.concatenate(windows), np.concatenate(labels))
    return network


def predictor(spark: SparkSession, network: Network | None) -> Column:
    """A column function: text -> struct<lang, score>, from the whole text.

    A null text, or one without a letter, is "und" with score 0. So is every
    text if there was nothing to learn from.
    """
    prepare_workers()
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        net = shared.value
        for texts in batches:
            languages, scores = [], []
            for _, data, offsets in slices(texts):
                if net is None or not len(data):
                    languages += [UNDETERMINED] * (len(offsets) - 1)
                    scores += [0.0] * (len(offsets) - 1)
                    continue
                windows, counts = windows_of(data, offsets)
                each = np.concatenate([net.probabilities(windows[i : i + 256]) for i in range(0, len(windows), 256)])
                totals = np.vstack([np.zeros(each.shape[1]), np.cumsum(each, axis=0, dtype=np.float64)])
                ends = np.cumsum(counts)
                means = (totals[ends] - totals[ends - counts]) / np.maximum(counts, 1)[:, None]
                languages += [net.languages[k] for k in means.argmax(axis=1)]
                scores += np.clip(means.max(axis=1), 0, 1).tolist()
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    def apply(text: Column) -> Column:
        none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), predict(text)).otherwise(none)

    return apply


def learnable(docs: DataFrame) -> Column:
    """Documents that a network may learn from; the other fifth is held out to measure it."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) != 0, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language: doc_id, held_out, lang_pred, score. Learns from labelled documents not held out.

    A row with a null doc_id counts as held out.
    """
    predict = predictor(docs.sparkSession, trained_network(docs.filter(learnable(docs))))
    found = docs.select("doc_id", (~learnable(docs)).alias("held_out"), predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def in_known_language(docs: DataFrame, least: float = 0.4) -> DataFrame:
    """The documents whose language is recognised with at least this score; all columns stay.

    Without any labelled document there is no language to know, and all stay.
    """
    network = trained_network(docs.filter(learnable(docs)))
    if network is None:
        LOG.warning("no document has a language label; all documents stay")
        return docs
    found = predictor(docs.sparkSession, network)(F.col("text"))
    return docs.filter(F.exists(F.array(found), lambda f: (f["lang"] != UNDETERMINED) & (f["score"] >= least)))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a network trained on four fifths of them."""
    return predicted_languages(spark.read.parquet(f"{source_dir}/documents.parquet"))
