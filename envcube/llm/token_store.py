"""Token ids of a corpus in a compact binary form, in document order.

Documents are sorted by id and stored in blocks of a few megabytes of text. Each block ranks its ids
by frequency and writes the ranks in 1 to 4 bytes each. The byte counts stand apart, four to a
control byte, so that numpy decodes a block with one table lookup and no loop. Blocks are rows
of a Parquet table: Spark commits them once, whatever executors are lost on the way.

Null texts count as empty: only the end id is stored. Null ids come first, repeated ids stand
side by side, and each row keeps ids of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.storage import run_dir
from .tokens import encoder, tokenizer_file
from .words import text_blocks

#: Byte counts (1 to 4) of the four values that each control byte describes.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1

BLOCKS = (
    "part int, block int, first_id long, n_ids long, doc_ids array<long>, doc_tokens array<long>, "
    "ranked binary, control binary, data binary"
)


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ids by falling frequency, control bytes and data bytes of a run of ids."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), "<u4")
    rank[ranked] = np.arange(len(ranked))
    values = rank[ids]
    size = 1 + (values >= 1 << 8).astype(np.uint8) + (values >= 1 << 16) + (values >= 1 << 24)
    codes = np.zeros((len(ids) + 3) // 4 * 4, np.uint8)
    codes[: len(ids)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    return ranked.tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack_ids`` packed."""
    size = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    spread = np.zeros((n, 4), np.uint8)
    spread[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranked, "<u4")[spread.view("<u4").reshape(-1)]


def write_token_store(documents: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Encode every text of ``documents`` (doc_id, text), append ``end`` and store the ids at ``path``."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        for i, batch in enumerate(text_blocks(batches, "text")):
            ids, bounds = encoder(shared.value).encode(batch["text"], end)
            row = (part, i, first, len(ids), batch["doc_id"].to_pylist(), np.diff(bounds), *pack_ids(ids))
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3)
            names = ["part", "block", "first_id", "n_ids", "doc_ids", "doc_tokens", "ranked", "control", "data"]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)
            first += len(ids)

    documents.select("doc_id", "text").orderBy("doc_id").mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: doc_id, start (ids before it in the corpus), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(BLOCKS).parquet(path)
    # One row for each written partition, so few that one task can add them up.
    sizes = {r.part: r.n for r in stored.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["ranked"], row["control"], row["data"], row["n_ids"]).astype("<u4")
                sizes = np.array(row["doc_tokens"], np.int64)
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                raw = pa.py_buffer(ids.tobytes())
                own = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds * 4), raw])
                starts = before[row["part"]] + row["first_id"] + bounds[:-1]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(sizes), own.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    return stored.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def corpus_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the token ids of all documents and return the place, number and crc32 of each one's."""
    path = run_dir(spark, "token_store")
    write_token_store(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_file(), end=2)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
