"""Near-duplicate documents by MinHash, odd sketches and a check on the full word shingles.

A document is the set of its distinct shingles of ``SHINGLE`` words. Documents with equal sets
are joined first, and one stands for all. Of each set, ``SAMPLES`` MinHash samples are taken:

* Bands of the first samples are the keys under which similar documents meet. Two documents of
  similarity 0.75 share none of the 40 bands about twice in 100,000 pairs.
* An odd sketch folds all samples into a bitmap of parities. The population count of two sketches' XOR
  estimates high similarities closely, so few pairs go on to have their whole texts compared.

Every document of a band is first compared with one other alone: the one that meets most documents over all
its bands, which is the original where a band holds its variants. Documents that come out connected
need no further comparison with each other, so a large group of copies costs as many comparisons as
it has members. Only those that are still apart from their band's leader are then compared with
the rest of the band.

In a large band these would be too many pairs, and most of them only share what they have from the leader.
There, documents meet again under single shingles in which they differ from the leader. No link is lost
by this; ``differences`` says why.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.storage import run_dir
from .components import components, stored
from .words import mix, shingle_hashes, split_words, text_blocks

SHINGLE = 5
BANDS, ROWS = 40, 5
#: More than the bands need: variants of one original are often 0.5 to 0.6 alike, which sketches must tell from 0.75.
SAMPLES = 400
SKETCH_BITS = 2048
#: Members of a band that are compared pair by pair; those of larger bands must differ from the leader in the same way.
SMALL_BAND = 50

_random = np.random.RandomState(11)
_FLIPS = _random.randint(0, 2**32, SAMPLES, dtype=np.uint32)
_FACTORS = _random.randint(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

SIGNATURES = "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, sketch array<long>"
DIFFERENCES = "leader long, shingle long, doc_id long, own long, texts long, size long, most long, enough long"


def _distinct_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and the texts' bounds in them."""
    hashes, bounds = shingle_hashes(split_words(texts), SHINGLE)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(bounds)))


def _samples(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash samples, a row for each set; no set is empty."""
    x = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), SAMPLES), np.uint32)
    for i in range(SAMPLES):
        out[:, i] = np.minimum.reduceat((x ^ _FLIPS[i]) * _FACTORS[i], starts)
    return out


def _bands(samples: np.ndarray) -> np.ndarray:
    key = np.arange(BANDS, dtype=np.uint64)[None, :]
    for j in range(ROWS):
        key = mix(key + samples[:, j : BANDS * ROWS : ROWS])
    return key.view(np.int64)


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Each sample flips one bit of its row's bitmap."""
    out, row = np.zeros((len(samples), SKETCH_BITS // 64), np.uint64), np.arange(len(samples))
    for i in range(SAMPLES):
        bit = mix(samples[:, i] + np.uint64(i << 32)) % np.uint64(SKETCH_BITS)
        out[row, (bit >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (bit & np.uint64(63))
    return out.view(np.int64)


def most_different_bits(similarity: float) -> int:
    """Different bits that two sketches of sets of this similarity hardly ever exceed.

    A sample that differs flips a bit in either sketch. The bound allows for four standard deviations
    of the number of differing samples, and for one more of the bits that they flip.
    """
    differing = SAMPLES * (1 - similarity) + 4 * (SAMPLES * similarity * (1 - similarity)) ** 0.5
    bits = SKETCH_BITS / 2 * (1 - np.exp(-4 * min(differing, SAMPLES) / SKETCH_BITS))
    return int(np.ceil(bits + bits**0.5))


def signatures(documents: DataFrame) -> DataFrame:
    """``SIGNATURES`` of each row; rows without a word have no bands and no sketch."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            hashes, bounds = _distinct_sets(batch["text"])
            sizes = np.diff(bounds)
            full = sizes > 0
            total, parity = np.zeros((2, len(sizes)), np.uint64)
            lists = [pa.nulls(len(sizes), pa.list_(pa.int64()))] * 2
            if full.any():
                starts = bounds[:-1][full]
                total[full], parity[full] = np.add.reduceat(mix(hashes), starts), np.bitwise_xor.reduceat(hashes, starts)
                samples = _samples(hashes, starts)
                place = pa.array(np.where(full, np.cumsum(full) - 1, 0), mask=~full)
                lists = [_lists(x(samples)).take(place) for x in (_bands, _odd_sketches)]
            columns = [batch["doc_id"].cast(pa.int64()), *(pa.array(x) for x in (sizes, total.view(np.int64), parity.view(np.int64))), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in SIGNATURES.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(signed, SIGNATURES)


def _lists(rows: np.ndarray) -> pa.Array:
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(rows.ravel()))


def _alike(limit: int) -> Column:
    """Whether the sketches ``sketch`` and ``other_sketch`` differ in ``limit`` bits at most."""
    different = [F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(SKETCH_BITS // 64)]
    return sum(different[1:], different[0]) <= limit


def _row_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashes that are equal only where both the shingle and the row are."""
    return mix(hashes + np.repeat(mix(np.arange(1, len(bounds), dtype=np.uint64)), np.diff(bounds)))


def _row_sums(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets reach the similarity."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            sets = [_distinct_sets(batch[c]) for c in ("text", "other_text")]
            keys = [_row_keys(*x) for x in sets]
            both = np.isin(keys[0], keys[1])
            row = np.repeat(np.arange(batch.num_rows), np.diff(sets[0][1]))
            common = np.bincount(row[both], minlength=batch.num_rows)
            union = np.diff(sets[0][1]) + np.diff(sets[1][1]) - common
            yield batch.select(["a", "b"]).filter(pa.array((100 * common >= percent * union) & (union > 0)))

    texts = documents.select(F.col("doc_id").alias("a"), "text")
    others = documents.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text"))
    return pairs.join(texts, "a").join(others, "b").select("a", "b", "text", "other_text").mapInArrow(compared, "a long, b long")


def differences(members: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Shingles under which ``members`` (doc_id, leader, own, led) that are apart from their leader meet all they are linked with.

    A document x is linked with y if they share ``percent / (100 + percent)`` of the sum of their sizes. Say that x is
    not linked with the leader, and shares with y only what the leader has, too. Then x shares no more with y than with
    the leader, so y must be smaller than the leader. Of the leader's shingles that y lacks, x has less than that share of
    the difference in size. So x and y have in common a shingle that the leader lacks, or lack one
    of any so many that y lacks.

    ``size`` is that of a document to be found under a shingle. ``most`` is the largest size that a document apart
    from its leader looks for there. Either is null where it does not apply. As linked documents lack
    few of each other's shingles, it is ``enough`` to look under any so many of those that the leader lacks; null means all.
    ``texts`` tells apart the texts of documents that share an id.
    """

    def told_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            (hashes, bounds), (led, led_bounds) = (_distinct_sets(batch[c]) for c in ("text", "leader_text"))
            keys, led_keys = _row_keys(hashes, bounds), _row_keys(led, led_bounds)
            sizes, led_sizes, rows = np.diff(bounds), np.diff(led_bounds), np.arange(batch.num_rows)
            new, lacking = ~np.isin(keys, led_keys), ~np.isin(led_keys, keys)
            new_row, lacking_row = np.repeat(rows, sizes)[new], np.repeat(rows, led_sizes)[lacking]
            shared = sizes - np.bincount(new_row, minlength=len(rows))
            lacked = -(-percent * np.maximum(led_sizes - sizes, 0) // (100 + percent))
            place = np.arange(len(lacking_row)) - np.searchsorted(lacking_row, lacking_row)
            texts = mix(_row_sums(hashes, bounds)) ^ _row_sums(led, led_bounds)
            enough = sizes - -(-percent * sizes // 100) + 1
            largest = sizes * 100 // percent
            largest_without_new = (100 + percent) * shared // percent - sizes

            row = np.concatenate([new_row, lacking_row])
            most = np.concatenate([largest[new_row], largest_without_new[lacking_row]])
            found = np.concatenate([np.ones(len(new_row), bool), place < lacked[lacking_row]])
            looks = batch["apart"].to_numpy(zero_copy_only=False)[row] & (100 * most >= percent * sizes[row])
            use = found | looks
            leader, doc_id, own = (batch[c].take(pa.array(row)) for c in ("leader", "doc_id", "own"))
            shingle = np.concatenate([hashes[new], led[lacking]])
            numbers = [pa.array(sizes[row], mask=~found), pa.array(most, mask=~looks), pa.array(enough[row], mask=np.arange(len(row)) >= len(new_row))]
            columns = [leader, pa.array(shingle.view(np.int64)), doc_id, own, pa.array(texts[row].view(np.int64)), *numbers]
            yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in DIFFERENCES.split(", ")]).filter(pa.array(use))

    texts = documents.select("doc_id", "text")
    leaders = documents.select(F.col("doc_id").alias("leader"), F.col("text").alias("leader_text"))
    both = members.withColumn("apart", F.expr("own <> led")).join(texts, "doc_id").join(leaders, "leader")
    return both.select("doc_id", "leader", "own", "apart", "text", "leader_text").mapInArrow(told_apart, DIFFERENCES)


def _differing_alike(differing: DataFrame) -> DataFrame:
    """Pairs (doc_id, other) that meet in ``differing``; each document looks under its rarest shingles."""
    under = ["leader", "shingle"]
    found = differing.where("size is not null")
    rarest = Window.partitionBy("leader", "doc_id", "texts", "enough").orderBy("n", "shingle")
    looking = differing.where("most is not null").drop("size").join(found.groupBy(*under).agg(F.count("*").alias("n")), under)
    looking = looking.withColumn("place", F.dense_rank().over(rarest)).where("enough is null or place <= enough")
    others = found.select(*under, F.col("doc_id").alias("other"), F.col("own").alias("other_own"), "size")
    pairs = looking.join(others, under).where("own <> other_own and size <= most")
    return pairs.select(F.least("doc_id", "other").alias("doc_id"), F.greatest("doc_id", "other").alias("other")).distinct()


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of ``documents`` (doc_id, text).

    ``component_id`` is the lowest id that links of ``percent`` similarity or more lead to. Texts
    without words, null ones included, are linked with nothing. Rows that share an id are one
    document with several texts; a null id has a null component.
    """
    folder = run_dir(documents.sparkSession, "near_duplicates")
    signed = stored(signatures(documents), f"{folder}/signatures")
    limit = most_different_bits(percent / 100)

    sets = ["n_shingles", "set_sum", "set_xor"]
    first = signed.where("n_shingles > 0").groupBy(*sets).agg(F.min("doc_id").alias("first"))
    copies = signed.select("doc_id", *sets).join(first, sets).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    firsts = signed.join(first.withColumnRenamed("first", "doc_id"), ["doc_id", *sets], "left_semi")
    firsts = stored(firsts.select("doc_id", "bands", "sketch"), f"{folder}/firsts")

    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"), F.count("*").alias("n"))
    met = stored(banded.join(shared.where("lowest < highest").select("band", "n"), "band"), f"{folder}/met")
    known = met.groupBy("doc_id").agg(F.sum("n").alias("known"))
    leaders = met.join(known, "doc_id").groupBy("band").agg(F.max(F.struct("known", "doc_id")).getField("doc_id").alias("leader"))
    banded = stored(met.join(leaders, "band"), f"{folder}/banded")
    sketches = firsts.select("doc_id", "sketch")
    others = firsts.select(F.col("doc_id").alias("other"), F.col("sketch").alias("other_sketch"))
    near = banded.where("doc_id <> leader").select(F.least("doc_id", "leader").alias("doc_id"), F.greatest("doc_id", "leader").alias("other")).distinct()
    near = near.join(sketches, "doc_id").join(others, "other").where(_alike(limit))
    links = stored(confirmed(near.select(F.col("doc_id").alias("a"), F.col("other").alias("b")), documents, percent), f"{folder}/links")

    reached = stored(components(links.unionByName(copies)), f"{folder}/reached")
    of = lambda c, name: reached.select(F.col("id").alias(c), F.col("component").alias(name))
    placed = banded.join(of("doc_id", "own"), "doc_id").join(of("leader", "led"), "leader").select("band", "n", "doc_id", "own", "led")
    mixed = placed.where("own <> led").select("band").distinct()
    placed = stored(placed.join(mixed, "band", "left_semi"), f"{folder}/placed")

    small = placed.where(F.col("n") <= SMALL_BAND)
    members = small.select("band", F.col("doc_id").alias("other"), F.col("own").alias("other_own")).join(others, "other")
    late = small.where("own <> led").join(sketches, "doc_id").join(members, "band").where((F.col("own") != F.col("other_own")) & _alike(limit))
    late = late.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))

    # A large band's leader gives way to the one of its component that meets most documents: fewer members are far from it.
    hubs = known.join(of("doc_id", "led"), "doc_id").groupBy("led").agg(F.max(F.struct("known", "doc_id")).getField("doc_id").alias("leader"))
    large = placed.where(F.col("n") > SMALL_BAND).select("doc_id", "own", "led").distinct().join(hubs, "led").where("doc_id <> leader")
    large = stored(large, f"{folder}/large")
    if not large.isEmpty():
        alike = _differing_alike(stored(differences(large, documents, percent), f"{folder}/differing"))
        led = large.where("own <> led").select(F.least("doc_id", "leader").alias("doc_id"), F.greatest("doc_id", "leader").alias("other"))
        alike = alike.unionByName(led).join(sketches, "doc_id").join(others, "other").where(_alike(limit))
        late = late.unionByName(alike.select(F.col("doc_id").alias("a"), F.col("other").alias("b")))
    late = stored(confirmed(late.distinct(), documents, percent), f"{folder}/late_links")

    joined = components(late.join(of("a", "own"), "a").join(of("b", "other_own"), "b").select(F.col("own").alias("a"), F.col("other_own").alias("b")))
    found = reached.join(joined.select(F.col("id").alias("component"), F.col("component").alias("lowest")), "component", "left")
    found = found.select(F.col("id").alias("doc_id"), F.coalesce("lowest", "component").alias("component_id"))
    return signed.select("doc_id", "n_shingles").join(found, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the one with the lowest id of each group is kept."""
    groups = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
