"""Pack documents into training sequences by multiway number partitioning.

A document longer than the window gives as many full sequences as it fills. What is left of
it is cut into pieces of a quarter window at most. Pools of such pieces are dealt to windows by
Karmarkar-Karp differencing: each piece begins as a partial partition of its own, and the
two most uneven ones are merged again and again, large windows upon small ones. The windows come
out nearly equal; if one is over capacity, there is one window more and the pool is dealt anew.

Null texts count as empty and give the end id alone. Repeated rows are packed each for itself.
An empty table gives no pieces.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokens import encoder, tokenizer_file
from .words import text_blocks

#: Pieces that are dealt together; more leave less padding and take more time for each.
POOL = 2048

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def deal(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by largest differencing over ``windows`` windows."""
    loads: dict[int, np.ndarray] = {}
    heap = []
    for i, size in enumerate(sizes.tolist()):
        loads[i] = np.array([size])  # rising; windows without pieces are left out
        heap.append((-size, i))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        x, y = loads.pop(a), loads.pop(b)
        n = min(windows, len(x) + len(y))
        pad = lambda v: np.concatenate([np.zeros(n - len(v), v.dtype), v])
        both = pad(x) + pad(y)[::-1]
        order = np.argsort(both, kind="stable")
        i = len(sizes) + len(merges)
        merges.append((a, len(x), b, len(y), order))
        loads[i] = both[order]
        heapq.heappush(heap, (-int(loads[i][-1] - (loads[i][0] if n == windows else 0)), i))
    labels = {heap[0][1]: np.arange(len(loads[heap[0][1]]))} if heap else {}
    for i in range(len(merges) - 1, -1, -1):
        a, n_a, b, n_b, order = merges[i]
        merged = np.empty(len(order), np.int64)
        merged[order] = labels.pop(len(sizes) + i)
        labels[a], labels[b] = merged[len(order) - n_a :], merged[::-1][len(order) - n_b :]
    return np.array([labels[i][0] for i in range(len(sizes))], np.int64)


def deal_within(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """As ``deal``, with the fewest windows that hold the pieces so dealt."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = deal(sizes, windows)
        if np.bincount(window, sizes).max() <= capacity:
            return window
        windows += 1


def pack(documents: DataFrame, tokenizer: str, end: int, capacity: int = 2048) -> DataFrame:
    """Pieces of all ``documents`` (doc_id, text) with their place in a sequence and their ids.

    ``ids`` are little-endian unsigned 32-bit integers. Each task packs the rows that it reads.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    most = max(1, capacity // 4)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        pool: list[tuple] = []  # doc_id, start, doc_tokens, ids

        def rows(made: list[tuple]) -> pa.RecordBatch:
            doc_id, start, total, ids, at, offset = zip(*made, strict=True)
            columns = [doc_id, start, [len(x) for x in ids], total, at, offset]
            raw = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), raw], names=[x.split()[0] for x in PIECES.split(", ")])

        def dealt(pool: list[tuple]) -> pa.RecordBatch:
            nonlocal sequence
            window = deal_within(np.array([len(p[3]) for p in pool]), capacity)
            made, filled = [], {}
            for w, piece in zip(window.tolist(), pool, strict=True):
                made.append((*piece, sequence + w, filled.get(w, 0)))
                filled[w] = filled.get(w, 0) + len(piece[3])
            sequence += len(filled)
            return rows(made)

        for batch in text_blocks(batches, "text"):
            ids, bounds = encoder(shared.value).encode(batch["text"], end)
            full = []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                rest = b - (b - a) % capacity
                for at in range(a, rest, capacity):
                    full.append((doc_id, at - a, b - a, ids[at : at + capacity], sequence, 0))
                    sequence += 1
                pool += [(doc_id, at - a, b - a, ids[at : min(b, at + most)]) for at in range(rest, b, most)]
            if full:
                yield rows(full)
            while len(pool) >= POOL:
                yield dealt(pool[:POOL])
                pool = pool[POOL:]
        if pool:
            yield dealt(pool)

    return documents.select("doc_id", "text").mapInArrow(pieces, PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a crc32 of each piece's ids."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return digest_pieces(pack(documents, tokenizer_file(), end=1))


def digest_pieces(pieces: DataFrame) -> DataFrame:
    columns = ["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"]
    return pieces.select(*columns)
