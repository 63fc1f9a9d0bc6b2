"""Toxicity of documents from two class-conditional Kneser-Ney models.

One model is trained on toxic and one on ordinary documents. As Kneser-Ney asks, a word counts
by the different words that it follows, not by how often it occurs, so that one text which
repeats itself proves little. Both models discount their counts and back off from a word to its first
``BEGINNING`` characters, so that rare and unseen forms share the evidence of their relatives, and from there
to one distribution over the counts of both: an expression that is rare in either class then says little.

A document's strength is the highest length-normalised difference of the two log-likelihoods
over its passages of ``PASSAGE`` words, for a few toxic expressions do not show in the mean of a
long text. A logistic curve, centred where labelled documents that were kept back are best
told apart, turns it into a score from 0 to 1.

Labelled rows are sampled up to ``most_toxic`` and ``most_ordinary`` documents; every text is
scored, whole. Null and empty texts, and all texts when one class has no example, score
below 0.5. Repeated rows are scored alike; null labels are not learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from .words import PUNCTUATION, Words, beginning_hashes, mix, split_words, text_blocks

#: Characters at the beginning of a word that stand for its rare forms.
BEGINNING = 6
#: Counts up to this are left to the backoff.
DISCOUNT = 3.0
#: Words in a passage.
PASSAGE = 5
_START = np.uint64(0x51A7)


def _example_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of the example documents with the word before it."""
    for batch in text_blocks(batches, "text"):
        words = split_words(batch["text"], PUNCTUATION)
        before = np.roll(words.hashes, 1)
        before[words.rows[:-1][words.counts > 0]] = _START
        toxic = np.repeat(batch["toxic"].to_numpy(zero_copy_only=False), words.counts).astype(np.int64)
        pair = mix(before * np.uint64(0x9E3779B97F4A7C15) + words.hashes)
        _, first = np.unique(pair + toxic.astype(np.uint64), return_index=True)
        hashes = (before, words.hashes, beginning_hashes(words, BEGINNING))
        columns = [*(h[first].view(np.int64) for h in hashes), toxic[first]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["before", "word", "beginning", "toxic"])


@dataclass(frozen=True)
class Differences:
    """Log-likelihood difference (toxic less ordinary) by hash, and that of all other hashes."""

    hashes: np.ndarray
    values: np.ndarray
    other: float = 0.0

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Difference of each of ``hashes``, and whether it is known."""
        if not len(self.hashes):
            return np.full(len(hashes), self.other), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.values[at], self.other), known


_NOTHING = Differences(np.zeros(0, np.uint64), np.zeros(0))


@dataclass(frozen=True)
class ToxicityModel:
    """Differences of the words and, for words that no example holds, of their beginnings; and the curve."""

    words: Differences = _NOTHING
    beginnings: Differences = _NOTHING
    centre: float = np.inf
    slope: float = 1.0

    def differences(self, words: Words) -> np.ndarray:
        """Log-likelihood difference of each word."""
        _, first, each = np.unique(words.hashes, return_index=True, return_inverse=True)
        whole, known = self.words.find(words.hashes[first])
        begun, _ = self.beginnings.find(beginning_hashes(words, BEGINNING)[first])
        return np.where(known, whole, begun)[each]

    def strengths(self, texts: pa.Array) -> np.ndarray:
        """Highest length-normalised log-likelihood difference over each text's passages."""
        words = split_words(texts, PUNCTUATION)
        out = np.full(len(words.counts), -np.inf)
        full = words.counts > 0
        if full.any():
            sums = np.concatenate([[0.0], np.cumsum(self.differences(words))])
            at = np.arange(1, len(sums))
            first = np.maximum(np.repeat(words.rows[:-1], words.counts), at - PASSAGE)
            out[full] = np.maximum.reduceat((sums[at] - sums[first]) / PASSAGE, words.rows[:-1][full])
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        x = np.clip(self.slope * (self.strengths(texts) - self.centre), -30.0, 30.0)
        return 1.0 / (1.0 + np.exp(-x))


def _counted(pairs: DataFrame) -> ToxicityModel:
    """Both models' tables from the word pairs of the example documents."""
    classes = [F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic")]
    followed = pairs.distinct().groupBy("word").agg(F.any_value("beginning").alias("beginning"), *classes).toPandas()
    hashes = {c: followed[c].to_numpy(np.int64).view(np.uint64) for c in ("word", "beginning")}
    order = np.argsort(hashes["word"])
    counts = followed[["ordinary", "toxic"]].to_numpy(float).T[:, order]
    total = counts.sum(axis=1, keepdims=True)
    if not len(order) or not total.all():
        return ToxicityModel()
    beginnings, parent = np.unique(hashes["beginning"][order], return_inverse=True)
    begun = np.stack([np.bincount(parent, c) for c in counts])
    kept = lambda c: np.maximum(c - DISCOUNT, 0) / total
    left = lambda c: np.minimum(c, DISCOUNT).sum(axis=1, keepdims=True) / total
    difference = lambda p: np.log(p[1]) - np.log(p[0])

    shared = begun.sum(axis=0) + 0.5
    of_beginning = kept(begun) + left(begun) * shared / shared.sum()
    form = counts.sum(axis=0) + 0.5
    form /= np.bincount(parent, form)[parent]
    of_word = kept(counts) + left(counts) * of_beginning[:, parent] * form
    unseen = left(counts) * of_beginning
    return ToxicityModel(
        Differences(hashes["word"][order], difference(of_word)),
        Differences(beginnings, difference(unseen), float(difference(left(counts) * left(begun))[0])),
    )


def _calibrated(model: ToxicityModel, strengths: np.ndarray, toxic: np.ndarray, weight: float) -> ToxicityModel:
    """Centre the curve at the cut with the fewest errors; ``weight``: of an ordinary document."""
    order = np.argsort(-strengths, kind="stable")
    s, y = strengths[order], toxic[order].astype(bool)
    if not y.any() or y.all():
        return model
    errors = np.concatenate([[0.0], np.cumsum(np.where(y, -1.0, weight))])[1:]
    cut = np.append(s[:-1] > s[1:], False)  # equal strengths fall on one side
    best = np.flatnonzero(cut & (errors == errors[cut].min())) if cut.any() else np.array([], int)
    if not len(best):
        return model
    i = int(best[len(best) // 2])
    low = s[i + 1] if np.isfinite(s[i + 1]) else s[i] - 1.0
    centre = (s[i] + low) / 2
    return replace(model, centre=centre, slope=4.0 / max(float(np.median(s[y]) - centre), 1e-3))


def train_toxicity(
    documents: DataFrame, labels: DataFrame, most_toxic: int = 2000, most_ordinary: int = 6000
) -> ToxicityModel:
    """Model from labelled documents: ``labels`` holds doc_id and toxic (0 or 1).

    Each class gives its documents with the lowest hashed ids, up to its bound. Four fifths of
    them are counted and one fifth sets the curve.
    """
    rows = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    total = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    chosen = [rows.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(n) for k, n in ((1, most_toxic), (0, most_ordinary))]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most the two bounds
    labelled = documents.select("doc_id", "text").join(sample, "doc_id").where("text is not null")
    examples = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = examples.withColumn("kept_back", F.pmod(F.xxhash64("text"), F.lit(5)) == 0).persist()
    counted = examples.where(~F.col("kept_back")).select("text", "toxic")
    model = _counted(counted.mapInArrow(_example_pairs, "before long, word long, beginning long, toxic long"))

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(model.strengths(batch["text"])), batch["toxic"]], names=["strength", "toxic"])

    back = examples.where("kept_back").select("text", "toxic").mapInArrow(strengths, "strength double, toxic int").toPandas()
    examples.unpersist()
    taken = {k: max(1, min(total.get(k, 0), n)) for k, n in ((1, most_toxic), (0, most_ordinary))}
    weight = (total.get(0, 0) / taken[0]) / max(total.get(1, 0) / taken[1], 1e-9)
    return _calibrated(model, back["strength"].to_numpy(), back["toxic"].to_numpy(), weight)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with a column toxicity (double, 0 to 1) in place of any of that name; null texts stay null."""
    spark: SparkSession = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c.lower() != "toxicity"]
    schema = documents.select(*kept, F.lit(0.0).alias("toxicity")).schema
    target = to_arrow_schema(schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(block["text"]) for block in text_blocks([batch], "text")]
            yield batch.append_column("toxicity", pa.array(np.concatenate([np.zeros(0), *scores]))).cast(target)

    return documents.select(*kept).mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ids.

    Ids whose crc32 is divisible by five are held out of training, to measure the model.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(documents, train_toxicity(documents, labels))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
