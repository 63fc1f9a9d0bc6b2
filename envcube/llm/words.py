"""Split whole Arrow text columns into hashed words with numpy.

A word is a longest run of bytes that are not separators; A-Z count as a-z. Words are
identified by a 64-bit hash: at a billion different words in one job, the chance that any
two share a hash stays below three in a hundred, and a given pair shares one in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words end at white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Words hold ASCII letters, ASCII digits and every character beyond ASCII.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.RandomState(7).randint(1, 2**63, 256).astype(np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2^64
_BLOCK = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _BLOCK)
_INVERSE = _powers(pow(_BASE, -1, 2**64), _BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of a text column: ``rows[i]:rows[i + 1]`` are those of row i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows of at most ``most_bytes`` of text.

    A longer text stands in a run of its own. Null texts become empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch[column].cast(pa.large_string()), "")
        batch = batch.set_column(batch.schema.get_field_index(column), column, texts)
        first, size = 0, 0
        for i, n in enumerate(np.diff(_offsets(texts))):
            if size and size + n > most_bytes:
                yield batch.slice(first, i - first)
                first, size = i, 0
            size += int(n)
        if first < batch.num_rows:
            yield batch.slice(first)


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Words of each text, in order."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(1, np.int64), none.astype(np.uint8))
    offsets = _offsets(texts)
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~separators[data]
    edge = np.ones(len(data) + 1, dtype=bool)  # a word may begin here, or end before here
    edge[1:-1] = ~(inside[1:] & inside[:-1])
    edge[offsets] = True
    starts = np.flatnonzero(inside & edge[:-1])
    ends = np.flatnonzero(inside & edge[1:]) + 1
    return Words(_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), data)


def beginning_hashes(words: Words, size: int) -> np.ndarray:
    """Hashes of the first ``size`` characters of each word; a shorter word counts whole."""
    first = (words.data & 0xC0) != 0x80  # bytes that begin a UTF-8 character
    places = np.append(np.flatnonzero(first), np.full(size, len(words.data)))
    character = np.cumsum(first)[words.starts] - 1
    return _hashes(words.data, words.starts, np.minimum(words.ends, places[character + size]))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the byte spans, from running sums over blocks of whole spans."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, side="right")))
        at, n = starts[i], int(ends[j - 1] - starts[i])
        powers = _POWERS if n <= _BLOCK else _powers(_BASE, n)
        inverse = _INVERSE if n <= _BLOCK else _powers(pow(_BASE, -1, 2**64), n)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[at : at + n]] * powers[:n], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - at] - sums[starts[i:j] - at]) * inverse[starts[i:j] - at]
        i = j
    return mix(out)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each row, and the rows' bounds in them.

    A row with fewer words, but not none, has its whole sequence as its one shingle.
    """
    h, counts = words.hashes, words.counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    row = np.repeat(np.arange(len(counts)), n)
    first = words.rows[:-1][row] + np.arange(bounds[-1]) - bounds[:-1][row]
    last = words.rows[1:][row]
    out = np.zeros(bounds[-1], dtype=np.uint64)
    for k, factor in enumerate(_powers(_BASE ^ 0x5DEECE66C, size + 1)[1:]):
        at = first + k
        if k == 0:
            out += h[at] * factor
        else:
            out += np.where(at < last, h[np.minimum(at, len(h) - 1)], np.uint64(0)) * factor
    return mix(out), bounds
