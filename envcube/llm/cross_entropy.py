"""Score documents by cross-entropy difference between a target and a background language model.

Both are bigram models with the same vocabulary and the same smoothing: the target model counts the
documents of the target set, the background model counts every document. Each word's loss under the
background model is subtracted from its loss under the target model. The mean over a document is its
score; the lower, the more it reads like the target set. What a document itself has added to a
model's counts is taken off before it is scored, or every target document would look familiar.

Words and pairs are known by 64-bit hashes, and no word takes the counts of another. Documents are dealt into parts of a few
megabytes. A part asks once for each of its different words and pairs, and gets back the counts alone, in the order of
its questions. So a pair of words crosses the network as one hash, and tables of counts stay smaller than the texts.

Texts without words, null ones included, have no losses and no score. Without target documents the target
model knows the shared vocabulary alone. Repeated rows are counted and scored each for itself.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.storage import run_dir
from .components import stored
from .words import PUNCTUATION, mix, split_words

#: Words that the shorter context weighs as much as.
SMOOTHING = 4.0

#: Bytes of text that ask for their counts together.
PART = 8 << 20

#: Words and pairs are counted in this many turns, so that only a share of them is on its way at a time.
TURNS = 2

#: Stands before the first word of a text.
_START = np.uint64(0)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_KINDS = ("word", "before", "pair")
_MODELS = ("background", "target")
_ASKED = "kind string, bucket long, part long, events array<long>, background array<long>, target array<long>"
#: The last three stand on one row of each bucket and are 0 on the others.
_COUNTED = "kind string, bucket long, part long, background array<long>, target array<long>, known long, all_background long, all_target long"
_SCORES = "doc_id long, n_tokens long, target_loss double, background_loss double"


def _read(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, dict[str, tuple[np.ndarray, np.ndarray]]]:
    """Number of words of each text, the text of each word, and the different hashes of each kind with their places in the texts."""
    words = split_words(texts.cast(pa.large_string()).combine_chunks(), PUNCTUATION)
    different, word = np.unique(words.hashes, return_inverse=True)
    before = np.roll(word, 1) + 1
    before[words.rows[:-1][words.counts > 0]] = 0
    contexts = np.append(_START, different)
    pairs = np.unique(mix(contexts[before] * _FACTOR + words.hashes), return_inverse=True)
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    return words.counts, row, {"word": (different, word), "before": (contexts, before), "pair": pairs}


def _own(n_tokens: np.ndarray, row: np.ndarray, places: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """How often each word, the one before it and both occur in their own text."""
    own = {}
    for kind in ("word", "pair"):
        _, each, n = np.unique(row * (len(row) + 1) + places[kind], return_inverse=True, return_counts=True)
        own[kind] = n[each]
    # A text's last word stands before no other.
    last = places["word"][np.cumsum(n_tokens)[row] - 1]
    own["before"] = np.where(places["before"] == 0, 1, np.roll(own["word"], 1) - (places["before"] == last + 1))
    return own


@dataclass(frozen=True)
class _Different:
    """What a part asks for: ``place[i]`` is where its i-th word or pair stands among the different ones.

    These stand by bucket, then by their counts in the part, since equal counts in a row compress well.
    """

    hashes: np.ndarray
    bucket: np.ndarray
    counts: tuple[np.ndarray, np.ndarray]
    place: np.ndarray


def _different(different: np.ndarray, found: np.ndarray, in_target: np.ndarray, buckets: int) -> _Different:
    background, target = (np.bincount(x, minlength=len(different)) for x in (found, found[in_target]))
    bucket = (different % np.uint64(buckets)).astype(np.int64)
    order = np.argsort((bucket << 16) + (np.minimum(background, 255) << 8) + np.minimum(target, 255), kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return _Different(different[order], bucket[order], (background[order], target[order]), place[found])


def _buckets(parts: int) -> int:
    return TURNS * (parts // (2 * TURNS) + 1)


def _questions(buckets: int, turn: int) -> Callable[[pa.Table], pa.Table]:
    """The different words and pairs of a part in the buckets of this turn, with their counts in the part."""

    def asked(documents: pa.Table) -> pa.Table:
        _, row, events = _read(documents["text"])
        in_target = documents["target"].to_numpy()[row]
        rows = []
        for kind in _KINDS:
            new = _different(*events[kind], in_target, buckets)
            used, first = np.unique(new.bucket, return_index=True)
            bounds = pa.array(np.append(first, len(new.bucket)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (new.hashes.view(np.int64), *new.counts)]
            part = pa.array(np.full(len(used), documents["part"][0].as_py(), np.int64))
            table = pa.table([pa.array([kind] * len(used), pa.string()), pa.array(used), part, *lists], names=_names(_ASKED))
            rows.append(table.filter(pa.array(used % TURNS == turn)))
        return pa.concat_tables(rows)

    return asked


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _answers(asked: pa.Table) -> pa.Table:
    """Counts in all parts of what each part asks for, in the same order."""
    asked = asked.combine_chunks()
    lengths = pc.list_value_length(asked["events"]).to_numpy()
    bounds = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
    different, place = np.unique(pc.list_flatten(asked["events"]).to_numpy(), return_inverse=True)
    counts = [np.bincount(place, pc.list_flatten(asked[m]).to_numpy()).astype(np.int64) for m in _MODELS]
    lists = [pa.ListArray.from_arrays(bounds, pa.array(x[place])) for x in counts]
    once = [pa.array(np.append(n, np.zeros(len(asked) - 1)).astype(np.int64)) for n in (len(different), *(x.sum() for x in counts))]
    return pa.table([*(asked[c] for c in ("kind", "bucket", "part")), *lists, *once], names=_names(_COUNTED))


@dataclass(frozen=True)
class LanguageModels:
    """Counts of both models, as the ``parts`` of the documents asked for them."""

    counts: DataFrame
    parts: int
    total: dict[str, int]
    known: int


def _dealt(documents: DataFrame, parts: int) -> DataFrame:
    return documents.select("doc_id", "text", "target", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("long").alias("part"))


def train_models(documents: DataFrame) -> LanguageModels:
    """Both models from ``documents`` (doc_id, text, target boolean)."""
    folder = run_dir(documents.sparkSession, "cross_entropy")
    size = stored(documents.agg(F.sum(F.octet_length("text").cast("long")).alias("bytes")), f"{folder}/size").first()["bytes"]
    parts = (size or 0) // PART + 1
    turns = []
    for turn in range(TURNS):
        asked = _dealt(documents, parts).groupBy("part").applyInArrow(_questions(_buckets(parts), turn), _ASKED)
        turns.append(stored(asked.groupBy("kind", "bucket").applyInArrow(_answers, _COUNTED), f"{folder}/counts-{turn}"))
    counts = reduce(DataFrame.unionByName, turns)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("known", "all_background", "all_target")]
    total = counts.where("kind = 'word'").agg(*sums).first()
    return LanguageModels(counts, parts, {m: total[f"all_{m}"] for m in _MODELS}, max(total["known"], 1))


def _scores(models: LanguageModels) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Mean losses of a part's documents from the counts that the part asked for."""

    buckets, total, known = _buckets(models.parts), models.total, models.known

    def scored(documents: pa.Table, counts: pa.Table) -> pa.Table:
        n_tokens, row, events = _read(documents["text"])
        in_target = documents["target"].to_numpy()[row]
        counts = counts.sort_by("bucket")
        own = _own(n_tokens, row, {kind: place for kind, (_, place) in events.items()})
        found = {}
        for kind in _KINDS:
            place = _different(*events[kind], in_target, buckets).place
            answers = counts.filter(pc.equal(counts["kind"], kind))
            found[kind] = {m: pc.list_flatten(answers[m]).to_numpy()[place] for m in _MODELS}
        losses = {}
        for model in _MODELS:
            # 1 where the model has counted the word's own document
            counted = in_target.astype(np.int64) if model == "target" else 1
            others = {kind: found[kind][model] - own[kind] * counted for kind in _KINDS}
            single = (others["word"] + 1) / (total[model] - n_tokens[row] * counted + known)
            loss = -np.log((others["pair"] + SMOOTHING * single) / (others["before"] + SMOOTHING))
            mean = np.bincount(row, loss, len(n_tokens)) / np.maximum(n_tokens, 1)
            losses[model] = pa.array(mean, mask=n_tokens == 0)
        columns = [documents["doc_id"].cast(pa.int64()), pa.array(n_tokens.astype(np.int64)), losses["target"], losses["background"]]
        return pa.table(columns, names=_names(_SCORES))

    return scored


def cross_entropy_difference(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, n_tokens, target_loss, background_loss and score of each row of ``documents`` (doc_id, text, target).

    These are the documents that the models have counted.
    """
    parts = _dealt(documents, models.parts).groupBy("part")
    counts = models.counts.select("kind", "bucket", "part", *_MODELS).groupBy("part")
    scored = parts.cogroup(counts).applyInArrow(_scores(models), _SCORES)
    return scored.withColumn("score", F.expr("target_loss - background_loss"))


def quality_cross_entropy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document against those labelled as good, the target set."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id", F.lit(True).alias("target")).distinct()
    marked = documents.join(good, "doc_id", "left").select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    marked = stored(marked, f"{run_dir(spark, 'quality_cross_entropy')}/marked")
    return cross_entropy_difference(marked, train_models(marked))
