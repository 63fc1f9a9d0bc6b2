"""Turn documents into fill-in-the-middle examples: the model sees both ends and writes the middle.

A text is cut between units (a run of ASCII letters, or any other single character), so that no
word is torn. Two cuts part it into prefix, middle and suffix, which are written in one of two
orders, each piece after its marker:

* ``psm``: prefix, suffix, middle
* ``spm``: suffix, prefix, middle
* ``plain``: the text as it is

Cuts and forms follow from a hash of the document's id alone, so that a rerun, on any number of
machines, gives the same examples. Each batch is cut in one pipeline of Arrow functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_LATER_BYTE = np.arange(256) & 0xC0 == 0x80  # of a character of several bytes

EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def split_units(texts: pa.Array) -> pa.LargeListArray:
    """The units of each text (large_string without nulls), as lists that share the texts' bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2] or pa.py_buffer(b"")
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]]
    letter = _LETTER[data]
    begins = ~_LATER_BYTE[data]
    begins[1:] &= ~(letter[1:] & letter[:-1])
    edges = np.zeros(len(data) + 1, bool)
    edges[:-1] = begins
    edges[offsets - offsets[0]] = True  # units never reach into the next text
    places = np.flatnonzero(edges)
    lists = np.searchsorted(places, offsets - offsets[0])
    units = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places + offsets[0]), body])
    return pa.LargeListArray.from_arrays(pa.array(lists), units)


def _joined(units: pa.Array, chosen: pa.Array, sizes: pa.Array) -> pa.Array:
    """One text of the ``chosen`` units for each row, which holds the next ``sizes`` of them."""
    bounds = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(sizes)])
    lists = pa.LargeListArray.from_arrays(bounds, units.filter(chosen))
    return pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).cast(pa.large_string())


def cut_pieces(texts: pa.Array, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, parted after its ``first`` and ``second`` unit."""
    lists = split_units(texts)
    units, row = lists.flatten(), pc.list_parent_indices(lists)
    n = pc.list_value_length(lists)
    before = pc.subtract(pc.cumulative_sum(n), n)
    ordinal = pc.subtract(pa.array(np.arange(len(units))), before.take(row))
    in_prefix, in_suffix = pc.less(ordinal, first.take(row)), pc.greater_equal(ordinal, second.take(row))
    in_middle = pc.invert(pc.or_(in_prefix, in_suffix))
    sizes = (first, pc.subtract(second, first), pc.subtract(n, second))
    return [_joined(units, role, size) for role, size in zip((in_prefix, in_middle, in_suffix), sizes, strict=True)]


def _examples(plain_percent: int, spm_percent: int):
    markers = [pa.scalar(m, pa.large_string()) for m in (PREFIX, SUFFIX, MIDDLE, "")]  # the last one parts nothing

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            texts = batch["text"]
            n = pc.list_value_length(split_units(texts))
            draws = [batch[f"draw_{i}"].to_numpy() for i in range(4)]
            cuts = [d % (n.to_numpy() + 1) for d in draws[:2]]
            prefix, middle, suffix = cut_pieces(texts, pa.array(np.minimum(*cuts)), pa.array(np.maximum(*cuts)))
            marked = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE)))
            plain = pc.or_(pc.or_(pc.equal(n, 0), marked), pa.array(draws[2] % 100 >= 100 - plain_percent))
            suffix_first = pa.array(draws[3] % 100 < spm_percent)
            psm = pc.binary_join_element_wise(markers[0], prefix, markers[1], suffix, markers[2], middle, markers[3])
            spm = pc.binary_join_element_wise(markers[1], suffix, markers[0], prefix, markers[2], middle, markers[3])
            sizes = [pc.if_else(plain, None, pc.utf8_length(p)) for p in (prefix, middle)]
            form = pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
            output = pc.if_else(plain, texts, pc.if_else(suffix_first, spm, psm))
            columns = [batch["doc_id"], n, form, *sizes, output.cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return transform


def fill_in_middle(documents: DataFrame, seed: str = "1", plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """One example for each row of ``documents`` (doc_id long, text string); other columns play no part.

    Gives doc_id, n (units of the text), form, prefix_chars and middle_chars (characters; null
    where the form is plain) and output. ``plain_percent`` of the documents stay plain, and
    ``spm_percent`` of the others put the suffix first. Empty texts, and texts that hold a marker
    themselves, always stay plain; a null text counts as empty. Rows with equal ids are cut by the
    same draws, and rows without an id by those of the seed alone.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *draws)
    return rows.mapInArrow(_examples(plain_percent, spm_percent), EXAMPLES)


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that an example was made from, rebuilt from its output and form alone."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}  # places of prefix, middle and suffix; 0 is the empty start
    rebuilt = {name: F.concat(*(parts[i] for i in places)) for name, places in order.items()}
    return F.when(F.col(form) == "psm", rebuilt["psm"]).when(F.col(form) == "spm", rebuilt["spm"]).otherwise(F.col(output))


def example_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Make an example of every document; digests of its output and of the text rebuilt from it."""
    examples = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(original_text()).alias("restored_sha256"),
    )
