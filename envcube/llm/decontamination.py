"""Find benchmark passages in training documents by winnowing.

A window is ``WINDOW`` consecutive words of an item, or all words of a shorter one. Of the ``GRAM``-word
grams in a window the one with the lowest hash is its fingerprint. Equal windows have equal
fingerprints wherever they stand, so every shared span of ``WINDOW`` words is found.

Documents are read once. A bitmap of fixed size, whatever the size of the benchmark, tells which of
their windows have a fingerprint that some item has too. Only those windows are shuffled and joined
with the items' windows, on fingerprint and whole window. Joined windows that overlap make up the
passage, however long it is.

Null texts have no words. Empty tables give no hits or no rows. Repeated rows are judged each for itself. Items
without an id count as one item, whose id is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.storage import run_dir
from .components import stored
from .words import PUNCTUATION, Words, mix, split_words, text_blocks

WINDOW = 10
GRAM = 5
_BITS = 1 << 24

DOCUMENTS = "doc_id long, row long, n_words long, windows array<struct<start:long,size:long,fingerprint:long,window:long>>"


def _grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they are of one text."""
    n = len(words.hashes)
    out = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        out[: n - k] = out[: n - k] * np.uint64(0x9E3779B97F4A7C15) + words.hashes[k:]
    return mix(out), np.repeat(words.rows[1:], words.counts) - np.arange(n) >= size


def _fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the full windows: their first words, fingerprints and hashes."""
    grams, _ = _grams(words, GRAM)
    whole = np.repeat(words.rows[1:], words.counts) - np.arange(len(grams)) >= WINDOW
    at = np.flatnonzero(whole)
    lowest = grams.copy()
    for k in range(1, WINDOW - GRAM + 1):
        np.minimum(lowest[:-k], grams[k:], out=lowest[:-k])
    return at, lowest[at], mix(grams[at] * np.uint64(3) + grams[at + WINDOW - GRAM])


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text"):
        words = split_words(batch["text"], PUNCTUATION)
        at, fingerprint, window = _fingerprints(words)
        row = np.searchsorted(words.rows, at, side="right") - 1
        parts = [(row, np.full(len(at), WINDOW), fingerprint, window)]
        for size in np.unique(words.counts[(words.counts > 0) & (words.counts < WINDOW)]):
            short = np.flatnonzero(words.counts == size)
            whole = _grams(words, int(size))[0][words.rows[short]]
            parts.append((short, np.full(len(short), size), whole, whole))
        row, size, fingerprint, window = (np.concatenate(x) for x in zip(*parts, strict=True))
        columns = [batch["item"].take(pa.array(row)), *(pa.array(x.astype(np.int64)) for x in (size, fingerprint.view(np.int64), window.view(np.int64)))]
        yield pa.RecordBatch.from_arrays(columns, names=["item", "size", "fingerprint", "window"])


def _bitmap(windows: DataFrame) -> np.ndarray:
    """Which hashed fingerprints the items have: 2 MB, merged from 64 bits a row at most."""
    bit = F.col("fingerprint").bitwiseAND(_BITS - 1)
    parts = windows.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(fingerprint & 63 as int))")).alias("bits")
    )
    rows = parts.toPandas()
    out = np.zeros(_BITS // 64, np.uint64)
    out[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each row of ``documents`` (doc_id, text) with what it shares with ``benchmark`` (item_id, text).

    Returns doc_id, n_words, spans (first word and number of words of each joined window, in order) and
    items (ids as sorted strings).
    """
    spark: SparkSession = documents.sparkSession
    folder = run_dir(spark, "benchmark_hits")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    schema = "item string, size long, fingerprint long, window long"
    windows = stored(items.mapInArrow(_item_windows, schema).distinct(), f"{folder}/items")
    short = [r.size for r in windows.where(F.col("size") < WINDOW).select(F.col("size")).distinct().toPandas().itertuples()]
    known = spark.sparkContext.broadcast(_bitmap(windows))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = TaskContext.get().partitionId() << 33
        has = lambda x: known.value[(x & np.uint64(_BITS - 1)).astype(np.int64)]
        for batch in text_blocks(batches, "text"):
            words = split_words(batch["text"], PUNCTUATION)
            at, fingerprint, window = _fingerprints(words)
            found = has(fingerprint)
            parts = [(at[found], np.full(found.sum(), WINDOW), fingerprint[found], window[found])]
            for size in short:
                whole, inside = _grams(words, size)
                at = np.flatnonzero(inside & has(whole))
                parts.append((at, np.full(len(at), size), whole[at], whole[at]))
            at, size, fingerprint, window = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(at, kind="stable")
            at, size, fingerprint, window = at[order], size[order], fingerprint[order], window[order]
            row = np.searchsorted(words.rows, at, side="right") - 1
            fields = [at - words.rows[row], size, fingerprint.view(np.int64), window.view(np.int64)]
            spans = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in fields], ["start", "size", "fingerprint", "window"])
            bounds = np.searchsorted(at, words.rows).astype(np.int32)
            rows = pa.array(np.arange(n, n + batch.num_rows))
            n += batch.num_rows
            columns = [batch["doc_id"].cast(pa.int64()), rows, pa.array(words.counts), pa.ListArray.from_arrays(pa.array(bounds), spans)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "n_words", "windows"])

    read = stored(documents.select("doc_id", "text").mapInArrow(candidates, DOCUMENTS), f"{folder}/documents")
    joined = read.select("row", F.inline("windows")).join(windows, ["size", "fingerprint", "window"])
    hits = joined.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "size"))).alias("spans"), F.sort_array(F.collect_set("item")).alias("items")
    )
    none = lambda c, kind: F.coalesce(c, F.array().cast(kind)).alias(c)
    return read.join(hits, "row", "left").select(
        "doc_id", "n_words", none("spans", "array<struct<start:long,size:long>>"), none("items", "array<string>")
    )


def words_in(spans: str) -> F.Column:
    """Number of words that the sorted spans of a column cover."""
    return F.expr(
        f"""aggregate({spans}, struct(0L as upto, 0L as n), (a, x) -> struct(
            greatest(a.upto, x.start + x.size) as upto,
            a.n + greatest(0L, x.start + x.size - greatest(a.upto, x.start)) as n), a -> a.n)"""
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and of which items."""
    documents, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    hits = benchmark_hits(documents, benchmark).withColumn("n_hit", words_in("spans"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
