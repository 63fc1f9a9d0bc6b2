"""The language of documents, told by the order in which their letter sequences rank.

Every language has its own most frequent sequences of up to three letters, and their order
hardly depends on the subject. A profile lists a language's first ``PROFILE`` sequences by falling
frequency. A document's own list is compared with each profile: a sequence counts by how far its
place there is from its place here, or by the length of the profile if it is missing there. The
language with the smallest sum is the answer.

Words are runs of letters, whatever their case, with a blank at both ends, so that how words begin and
end counts as well. Digits, punctuation and markup play no part.

Profiles are counted over every document with a known language: tasks add up their own counts
before Spark adds them by language and sequence. Only the finished profiles, ``PROFILE`` rows for each
language, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from .words import text_blocks

#: Sequences in a profile.
PROFILE = 400
#: The answer for texts without a letter.
UNDETERMINED = "und"

_BLOCK = 1 << 20  # bytes of text, and letters of a long text, that are counted at a time
_MOST_SUMS = 1 << 21  # counts that a task gathers before it passes them on


def _sums(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and how often each occurs or the sum of its counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    if counts is None or not len(keys):
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts, first)


def count_sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, sequence and count of each text's letter sequences, by row.

    A sequence is the numbers of its characters, 21 bits each; a blank at its end is part of it.
    """
    text = "\n" + "\n".join(texts) + "\n"
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    present = np.flatnonzero(np.bincount(codes))
    small = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in present])
    letters = np.unique(small)  # 0, for all that is no letter, comes first
    place = np.zeros(present[-1] + 1, np.int64)
    place[present] = np.searchsorted(letters, small)
    codes = place[codes]
    k = len(letters)
    kinds = 4 * k**3
    if kinds * len(texts) >= 2**63:  # tens of thousands of different letters
        half = len(texts) // 2
        one, two = count_sequences(texts[:half]), count_sequences(texts[half:])
        return np.append(one[0], two[0] + half), np.append(one[1], two[1]), np.append(one[2], two[2])

    row = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    at = np.flatnonzero(codes)
    parts = []
    for i in range(0, len(at), _BLOCK):
        here = at[i : i + _BLOCK]
        own, before, after = codes[here], codes[here - 1], codes[here + 1]
        base = row[here - 1] * kinds  # texts begin at the second character
        last = after == 0
        single, pair, three = k**3 + own, 2 * k**3 + before * k + own, 3 * k**3 + (before * k + own) * k + after
        ending = 2 * k**3 + own[last] * k
        parts.append(_sums(np.concatenate([base + single, base + pair, base + three, base[last] + ending])))
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    keys, counts = parts[0] if len(parts) == 1 else _sums(*map(np.concatenate, zip(*parts, strict=True)))
    rows, kind = np.divmod(keys, kinds)
    size, rest = np.divmod(kind, k**3)
    named = np.where(letters > 0, letters, ord(" "))
    sequence = named[rest % k]
    for i in (1, 2):
        sequence |= np.where(size > i, named[rest // k**i % k], 0) << 21 * i
    return rows, sequence, counts


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of a task's counts (lang, sequence, n)."""
    languages: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def gathered() -> Iterator[pa.RecordBatch]:
        for lang, (sequences, counts) in languages.items():
            columns = [pa.array([lang] * len(sequences), pa.string()), pa.array(sequences), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "sequence", "n"])

    for batch in text_blocks(batches, "text", _BLOCK):
        rows, sequences, counts = count_sequences(batch["text"].to_pylist())
        named = batch["lang"].dictionary_encode()
        of_row = named.indices.to_numpy()[rows]
        for i, lang in enumerate(named.dictionary.to_pylist()):
            own = of_row == i
            before = languages.get(lang, (sequences[:0], counts[:0]))
            languages[lang] = _sums(np.append(before[0], sequences[own]), np.append(before[1], counts[own]))
        if sum(len(s) for s, _ in languages.values()) > _MOST_SUMS:
            yield from gathered()
            languages.clear()
    yield from gathered()


@dataclass(frozen=True)
class Profiles:
    """The places of all known sequences (columns) in the languages' profiles (rows)."""

    languages: list[str]
    sequences: np.ndarray
    places: np.ndarray

    def nearest(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language of each text, and how well the order agrees with its profile (0 to 1)."""
        rows, sequences, counts = count_sequences(texts)
        if not len(rows) or not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        order = np.lexsort((sequences, -counts, rows))
        rows, sequences = rows[order], sequences[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        listed = place < PROFILE
        rows, sequences, place = rows[listed], sequences[listed], place[listed]
        column = np.minimum(np.searchsorted(self.sequences, sequences), len(self.sequences) - 1)
        known = self.sequences[column] == sequences
        size = np.bincount(rows, minlength=len(texts))
        best, answer = np.full(len(texts), np.inf), np.zeros(len(texts), np.int64)
        for i, profile in enumerate(self.places):
            there = np.where(known, profile[column], -1)
            distance = np.bincount(rows, np.where(there < 0, PROFILE, np.abs(there - place)), len(texts))
            nearer = distance < best
            best[nearer], answer[nearer] = distance[nearer], i
        names = [self.languages[i] if n else UNDETERMINED for i, n in zip(answer, size, strict=True)]
        return names, np.where(size > 0, 1 - best / np.maximum(size * PROFILE, 1), 0.0)


def learn_profiles(documents: DataFrame) -> Profiles:
    """Profiles of all languages in ``documents`` (text, lang); rows without a language teach nothing."""
    known = documents.where("lang is not null").select("text", "lang")
    counts = known.mapInArrow(_language_counts, "lang string, sequence long, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "sequence"))
    rows = counts.withColumn("place", place - 1).where(F.col("place") < PROFILE).select("lang", "sequence", "place").toPandas()
    languages = sorted(rows["lang"].unique())
    sequences, column = np.unique(rows["sequence"].to_numpy(np.int64), return_inverse=True)
    places = np.full((len(languages), len(sequences)), -1)
    places[np.searchsorted(languages, rows["lang"]) if len(rows) else [], column] = rows["place"]
    return Profiles(languages, sequences, places)


def identify_languages(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """``documents`` with lang_pred and score (0 to 1: agreement with the profile) in place of any such columns.

    Null texts and texts without a letter are undetermined, as all are where no language was learnt;
    their score is 0. Between equally near languages the first by name wins. Repeated rows are
    judged alike, and texts count whole, whatever their length.
    """
    shared = documents.sparkSession.sparkContext.broadcast(profiles)
    kept = [c for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    schema = documents.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    target = to_arrow_schema(schema)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text", _BLOCK):
            languages, scores = shared.value.nearest(batch["text"].to_pylist())
            yield batch.append_column("lang_pred", pa.array(languages, pa.string())).append_column("score", pa.array(scores)).cast(target)

    return documents.select(*kept).mapInArrow(judge, schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the ids.

    Ids whose crc32 leaves 2 when divided by four are held out of the profiles, to measure them.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    profiles = learn_profiles(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", "text"), profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
