"""Training-data operators against plain versions, on small tables with odd rows.

All texts, chat turns and labels here are made up for the tests.
"""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from envcube.llm import near_duplicates as near_duplicates_module
from envcube.llm.components import components
from envcube.llm.decontamination import benchmark_hits, words_in
from envcube.llm.line_dedup import _distinct_lines, without_repeated_lines
from envcube.llm.near_duplicates import _differing_alike, differences, near_duplicates
from envcube.llm.packing import deal_within, pack
from envcube.llm.token_store import pack_ids, read_token_store, unpack_ids, write_token_store
from envcube.llm.tokens import WordEncoder, tokenizer_file
from envcube.llm.words import PUNCTUATION, split_words
from envcube.plans.storage import shared_dir

SCHEMA = "doc_id long, text string, source string"


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    base = prose(1, 80)
    near = [*base[:40], "changed", *base[41:]]
    rows = [
        (1, " ".join(base), "a"),
        (2, " ".join(near), "a"),
        (3, " ".join(base).upper(), None),
        (4, " ".join(prose(2, 90)), "b"),
        (5, None, "b"),
        (6, "", "b"),
        (7, "two words", "c"),
        (8, "Two\twords\n", "c"),
        (9, " ".join(prose(3, 3000)), "c"),
        (9, " ".join(prose(3, 3000)), "c"),
        (10, "déjà vu <|endoftext|> 12's — ok", None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_words_are_those_of_a_pattern():
    texts = ["Ab c\x0bd\n\n e", None, "", "  ", "é-à b_2", "x" * 50]
    for separators, pattern in ((None, r"[^\x20\x09-\x0D]+"), (PUNCTUATION, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        words = split_words(pa.array(texts)) if separators is None else split_words(pa.array(texts), separators)
        expected = [re.findall(pattern, (t or "").lower()) for t in texts]
        assert words.counts.tolist() == [len(x) for x in expected]
        flat = [w for x in expected for w in x]
        hashes = words.hashes.tolist()
        assert all((a == b) == (flat[0] == w) for w, a, b in zip(flat, hashes, [hashes[0]] * len(flat), strict=True))


def test_near_duplicates_equal_brute_force(documents):
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(documents).collect()}
    sets = {}
    for r in documents.collect():
        words = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    expected = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                expected[a] = min(expected[a], expected[b])
    assert found == {(i, len(s), expected[i]) for i, s in sets.items()}
    assert expected[2] == expected[3] == 1 and expected[8] == 7


def variants(n: int) -> list[list[str]]:
    """A text, and made-up variants of it: words replaced at random, ends cut off, and variants of variants."""
    pick, out = random.Random(5), [prose(4, 120)]
    for i in range(1, n):
        words = list(out[0] if i % 5 else pick.choice(out))
        for k in range(pick.randint(0, 9)):
            words[pick.randrange(len(words))] = f"new{i}x{k}"
        out.append(words[: -pick.randint(1, 40)] if i % 7 == 0 and len(words) > 80 else words)
    return out


def links_of(texts: list[list[str]]) -> set[tuple[int, int]]:
    sets = [{tuple(x[i : i + 5]) for i in range(len(x) - 4)} for x in texts]
    pairs = ((a, b) for b in range(len(sets)) for a in range(b))
    return {(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}


def test_documents_apart_from_their_leader_meet_all_their_links(spark):
    texts = variants(500)
    source = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    links = links_of(texts)
    near = {b for a, b in links if a == 0}
    rows = [(i, 0, 0 if i in near else i, 0) for i in range(1, len(texts))]
    members = spark.createDataFrame(rows, "doc_id long, leader long, own long, led long")
    met = {(r.doc_id, r.other) for r in _differing_alike(differences(members, source, 75)).collect()}
    wanted = {(a, b) for a, b in links if a and not {a, b} <= near}
    assert len(wanted) > 50 and wanted <= met


def test_a_large_group_of_variants_takes_few_comparisons(spark, monkeypatch):
    texts, compared = variants(600), []
    confirmed = near_duplicates_module.confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_duplicates_module, "confirmed", counted)
    source = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(source).collect()}
    expected = list(range(len(texts)))
    for a, b in sorted(links_of(texts)):
        low, high = sorted((expected[a], expected[b]))
        expected = [low if x == high else x for x in expected]
    assert found == dict(enumerate(expected)) and len(set(expected)) > 50
    assert sum(compared) < 6 * len(texts)


def test_components_of_a_long_chain_and_of_loops(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 100), (200, 150), (150, 200), (None, 3)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 150: 150, 200: 150}


def test_finished_components_are_written_once(spark):
    folder = Path(shared_dir(spark)) / "envcube" / "components"
    before = set(folder.glob("*"))
    links = [(i, i + 1) for i in range(1, 40)] + [(i, i) for i in range(100, 3100)]
    assert components(spark.createDataFrame(links, "a long, b long")).count() == 3040
    (run,) = set(folder.glob("*")) - before
    assert sum(pq.read_metadata(f).num_rows for f in run.rglob("*.parquet")) < 2 * 3040


def test_repeated_lines_go_and_first_ones_stay(spark):
    line = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"
    close = line.replace("twenty", "twenty more")
    rows = [
        (1, f"{line}\nshort line", 7),
        (2, f"short line\n{line.upper()}\nits own line of more than five words", 8),
        (3, close, 9),
        (4, None, 1),
        (5, "", 2),
        (None, f"a b c d e f\n{line}", 3),
    ]
    source = spark.createDataFrame(rows, "doc_id long, text string, removed_lines int")
    found = {r.doc_id: (r.text, r.removed_lines) for r in without_repeated_lines(source).collect()}
    assert found == {
        None: (f"a b c d e f\n{line}", 0),
        1: ("short line", 1),
        2: ("its own line of more than five words", 2),
        3: ("", 1),
        4: (None, 0),
        5: ("", 0),
    }


def test_words_of_lines_stand_between_any_white_space(spark):
    tabbed = "\t".join(f"word{i}" for i in range(20))
    rows = [(1, f"{tabbed}\n\n没有空格的一行文字"), (2, f"{tabbed}\tmore\n\n没有空格的一行文字\n \t"), (3, "Short\nshorter\nshort")]
    found = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "\n \t", 3: "Short\nshorter"}


def test_lines_equal_brute_force_with_repeated_and_missing_ids(spark):
    pick = random.Random(21)
    vocabulary = [f"w{i}" for i in range(60)]
    base = [pick.sample(vocabulary, pick.choice((1, 3, 9, 10, 20, 25))) for _ in range(12)]

    def line():
        words = list(pick.choice(base))
        if pick.random() < 0.6:
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        if pick.random() < 0.3:
            words.append(pick.choice(vocabulary))
        return pick.choice((" ", "\t", "  ")).join(w.upper() if pick.random() < 0.1 else w for w in words)

    # Ids repeat and are missing; the first two rows hold similar lines at the same place.
    rows = [(7, " ".join(vocabulary[:20])), (7, " ".join([*vocabulary[:20], "more"])), (None, "a b c"), (None, "C b a")]
    rows += [(pick.choice((None, *range(12))), "\n".join(line() for _ in range(pick.randint(1, 6)))) for _ in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    key = {(r.doc_id, r.text): r.key for r in docs.select("*", F.xxhash64("doc_id", "text").alias("key")).collect()}
    placed = sorted(
        ((i is not None, i or 0, n, key[i, t]), frozenset(part.lower().split()), (i, t)) for i, t in set(rows) for n, part in enumerate(t.split("\n"))
    )
    kept = {r: [] for r in rows}
    for j, (at, words, row) in enumerate(placed):
        if not any(len(words & w) >= 0.9 * len(words | w) - 1e-9 for _, w, _ in placed[:j]):
            kept[row].append(row[1].split("\n")[at[2]])
    found = sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in without_repeated_lines(docs).collect())
    assert found == sorted((i is None, i or 0, "\n".join(kept[i, t])) for i, t in rows)


def test_only_similar_lines_are_compared(spark):
    pick = random.Random(5)
    pairs = []
    for size in (9, 17, 18, 20, 26, 35, 36, 40, 70, 300, 2000):
        words = [f"w{pick.getrandbits(40)}" for _ in range(size)]
        fewer = words[: -(-size * 9 // 10)]
        changed = words[: size - size // 20] + [f"x{i}" for i in range(size // 20)]
        pairs += [(words, other) for other in (fewer, changed) if len({*words} & {*other}) >= 0.9 * len({*words} | {*other})]
    # The number of the pair tells equal lines of different pairs apart.
    rows = [(2 * i + j, 0, 0, " ".join([f"pair{i}", *line])) for i, pair in enumerate(pairs) for j, line in enumerate(pair)]
    lines = spark.createDataFrame(rows, "doc_id long, key long, line int, text string")
    found = {r["at"].doc_id: set(r.parts or ()) for r in _distinct_lines(lines).collect()}
    assert all(found[2 * i] & found[2 * i + 1] for i, (a, b) in enumerate(pairs) if a != b)
    strangers = spark.createDataFrame(
        [(i, 0, 0, " ".join(["common", *(f"w{pick.getrandbits(40)}" for _ in range(30))])) for i in range(200)], lines.schema
    )
    parts = [p for r in _distinct_lines(strangers).collect() for p in r.parts]
    assert len(parts) == len(set(parts))


def test_benchmark_passages_of_every_length(spark):
    item = prose(5, 14)
    rows = [
        (1, " ".join(["x", *item[2:13], "y"])),
        (2, " ".join(item[:9])),
        (3, "Say: tiny, ITEM!"),
        (4, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(item)), (9, "tiny item"), (8, None), (7, "")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n, r["items"]) for r in benchmark_hits(docs, items).withColumn("n", words_in("spans")).collect()}
    assert found == {1: (13, 11, ["10"]), 2: (9, 0, []), 3: (3, 2, ["9"]), 4: (0, 0, [])}
    assert benchmark_hits(docs, items.limit(0)).where("size(items) > 0").count() == 0
    assert benchmark_hits(docs.limit(0), items).count() == 0


def test_word_by_word_encoding_equals_the_tokenizer(documents):
    texts = [r.text for r in documents.collect()] + ["A<|startoftext|>B <|STARTOFTEXT|>", "İstanbul ΣΑΣ é"]
    plain = Tokenizer.from_str(tokenizer_file())
    coder = WordEncoder(tokenizer_file())
    for _ in range(2):
        ids, bounds = coder.encode(pa.array(texts), 2)
        for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
            assert ids[a:b].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 2]


def test_packed_ids_come_back():
    for ids in (np.zeros(0, np.uint32), np.arange(70_000, dtype=np.uint32)[::-1], np.repeat(np.uint32(5), 9)):
        assert unpack_ids(*pack_ids(ids), len(ids)).tolist() == ids.tolist()


def test_token_store_round_trip(spark, documents, tmp_path):
    write_token_store(documents, str(tmp_path / "store"), tokenizer_file(), end=2)
    stored = sorted(read_token_store(spark, str(tmp_path / "store")).collect(), key=lambda r: r.start)
    plain, at = Tokenizer.from_str(tokenizer_file()), 0
    for r, given in zip(stored, sorted(documents.collect(), key=lambda r: r.doc_id), strict=True):
        ids = [*plain.encode(given.text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (given.doc_id, at, ids)
        at += len(ids)


def test_packing_keeps_every_id_once_within_capacity(documents):
    pieces = pack(documents, tokenizer_file(), end=1, capacity=256).collect()
    by_sequence, by_document = {}, {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
        by_document.setdefault(p.doc_id, []).append((p.start, p.length, p.doc_tokens))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    for doc_id, parts in by_document.items():
        copies = 2 if doc_id == 9 else 1
        assert sum(length for _, length, _ in parts) == copies * parts[0][2]


def test_differencing_fills_windows_evenly():
    sizes = np.array([random.Random(i).randint(1, 512) for i in range(400)])
    window = deal_within(sizes, 2048)
    loads = np.bincount(window, sizes)
    assert loads.max() <= 2048 and loads.max() - loads.min() <= 2048 // 100
