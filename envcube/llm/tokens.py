"""Encode text columns with a public tokenizer, each different word once per process.

For tokenizers that lower-case, drop white space and never join text across it: the ids of a
text are then those of its words, one after the other. Texts that hold the beginning of a
control string are encoded as they are, for those strings are told apart by case.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .words import split_words

#: Different words that a process remembers; others are encoded anew in each block.
MOST_WORDS = 2_000_000
#: Texts that the tokenizer takes at a time; its results take far more room than their ids.
_BATCH = 10_000


def tokenizer_file(path: str | None = None) -> str:
    """Text of a tokenizer file, by default word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Token ids of whole text columns; remembers those of the words it has met."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.words = np.zeros(0, np.uint64)  # sorted hashes
        self.first = np.zeros(0, np.int64)  # of each word's ids in self.ids
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        batches = (texts[i : i + _BATCH] for i in range(0, len(texts), _BATCH))
        return [np.array(x.ids, np.uint32) for b in batches for x in self.tokenizer.encode_batch_fast(b, add_special_tokens=False)]

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each text."""
        words = split_words(texts)
        different, at, each = np.unique(words.hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.words, different)
        new = np.ones(len(different), bool)
        inside = place < len(self.words)
        new[inside] = self.words[place[inside]] != different[inside]
        raw = words.data.tobytes()
        length, found = [np.zeros(0, np.int64)], [self.ids]
        missing = at[new]
        for i in range(0, len(missing), _BATCH):
            part = missing[i : i + _BATCH]
            own = self._plain([raw[a:b].decode("utf-8") for a, b in zip(words.starts[part], words.ends[part], strict=True)])
            length.append(np.fromiter(map(len, own), np.int64, len(own)))
            found.append(np.concatenate(own))
        length, ids = np.concatenate(length), np.concatenate(found)
        begins = len(self.ids) + np.cumsum(length) - length
        first, size = np.empty(len(different), np.int64), np.empty(len(different), np.int64)
        first[new], size[new] = begins, length
        first[~new], size[~new] = self.first[place[~new]], self.length[place[~new]]
        if len(self.words) + len(missing) <= MOST_WORDS:
            self.first, self.length = (np.insert(a, place[new], b) for a, b in ((self.first, begins), (self.length, length)))
            self.words, self.ids = np.insert(self.words, place[new], different[new]), ids
        size, first = size[each], first[each]
        upto = np.concatenate([[0], np.cumsum(size)])
        return ids[np.repeat(first - upto[:-1], size) + np.arange(upto[-1])], np.diff(upto[words.rows])

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end``, and the texts' bounds in them."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)
        ids, counts = self._look_up(pc.if_else(pa.array(odd), "", texts) if odd.any() else texts)
        plain = dict(zip(np.flatnonzero(odd).tolist(), self._plain(texts.filter(pa.array(odd)).to_pylist()), strict=True)) if odd.any() else {}
        for row, own in plain.items():
            counts[row] = len(own)
        bounds = np.concatenate([[0], np.cumsum(counts + 1)])
        out = np.full(bounds[-1], end, np.uint32)
        looked_up = np.ones(len(out), bool)
        looked_up[bounds[1:] - 1] = False
        for row, own in plain.items():
            looked_up[bounds[row] : bounds[row + 1]] = False
            out[bounds[row] : bounds[row + 1] - 1] = own
        out[looked_up] = ids
        return out, bounds


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this process, kept from task to task."""
    return WordEncoder(tokenizer)
