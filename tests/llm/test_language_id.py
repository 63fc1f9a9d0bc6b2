"""Language profiles against plain counting, and held-out accuracy. All words are made up for the tests."""

import random
from collections import Counter

import numpy as np

from envcube.llm import language_id
from envcube.llm.language_id import count_sequences, identify_languages, learn_profiles


def plain_counts(text):
    found = Counter()
    for word in "".join(c.lower()[0] if c.isalpha() else " " for c in text).split():
        padded = f" {word} "
        found.update(word)
        found.update(padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1))
    return found


def spelled(sequence):
    return "".join(chr(c) for c in (sequence >> 42, sequence >> 21 & 0x1FFFFF, sequence & 0x1FFFFF) if c)


def test_counts_equal_plain_counting(monkeypatch):
    texts = ["", "a", "Aa aÄ ÉÉ", "12 !", "日本語 x", "\n\nb\x00b", "Straße, İstanbul \U00010400", "over and over " * 50]
    for block in (1 << 20, 7):  # as one block, and a long text in many
        monkeypatch.setattr(language_id, "_BLOCK", block)
        found = [Counter() for _ in texts]
        for row, sequence, n in zip(*map(np.ndarray.tolist, count_sequences(texts))):
            found[row][spelled(sequence)] = n
        assert found == [plain_counts(t) for t in texts]


def test_many_different_letters():
    texts = ["".join(map(chr, range(0x4E00 + 1000 * i, 0x4E00 + 1000 * i + 900))) for i in range(20)] * 60
    rows, _, counts = count_sequences(texts)
    assert np.bincount(rows, counts).tolist() == [900 + 901 + 900] * len(texts)


def test_languages_are_told_apart(spark):
    pick = random.Random(3)
    parts = {"aa": ["tion", "the", "ing", "er"], "bb": ["ung", "lich", "sch", "ei"], "cc": ["eau", "ment", "é", "ou"]}

    def text(lang):
        return " ".join("".join(pick.choices(parts[lang], k=pick.randint(1, 3))) for _ in range(30))

    rows = [(i, text(lang), lang, 1) for i, lang in enumerate(list(parts) * 60)]
    odd = [(900, None, "aa", 1), (901, "", "bb", 1), (902, "12 - 3", None, 1), (None, text("bb"), None, 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, Score int")
    profiles = learn_profiles(docs.where("doc_id < 90"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, profiles).collect()}
    assert all(found[i][0] == lang and 0 < found[i][1] <= 1 for i, _, lang, _ in rows)
    assert found[900] == found[901] == found[902] == ("und", 0.0) and found[None][0] == "bb"
    untaught = learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, untaught).collect()} == {"und"}
    assert identify_languages(docs.limit(0), profiles).count() == 0
