"""Fill-in-the-middle examples against a plain rewrite. All texts are made up for the tests."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from envcube.llm.fill_in_middle import fill_in_middle, original_text

SCHEMA = "doc_id long, text string, form string, OUTPUT int"


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_plain_rewrite(spark):
    texts = [
        None, "", " ", "a", "\n\n", "été 日本語 \U0001f600 two words", "odd <P> marker", "<<S", "P>x<", "S>",
        "Ends with <", "tab\there\x00null", "x" * 50, "one two three four five six seven",
    ]
    rows = [(i, texts[i % len(texts)], "clash", i) for i in range(300)] + [(None, "no id at all", None, None), (5, "twice", "", 1), (5, "twice", "", 1)]
    made = fill_in_middle(spark.createDataFrame(rows, SCHEMA)).withColumn("back", original_text()).collect()
    found = sorted((repr((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output)), r.back) for r in made)
    assert found == sorted((repr((i, *expected(i, t))), t or "") for i, t, *_ in rows)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_text_longer_than_a_block(spark):
    text = "Länge zählt, wirklich. " * 400_000
    docs = spark.createDataFrame([(3, text), (4, "short")], "doc_id long, text string")
    row = fill_in_middle(docs).where("doc_id = 3").select("n", "form", "output", original_text().alias("back")).first()
    assert (row.n, row.form, row.output) == (expected(3, text)[0], expected(3, text)[1], expected(3, text)[4])
    assert row.back == text


@pytest.mark.parametrize("share, form", [(100, "plain"), (0, None)])
def test_share_of_plain_examples(spark, share, form):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some text here").alias("text"))
    forms = {r.form for r in fill_in_middle(docs, plain_percent=share).collect()}
    assert forms == {form} if form else "plain" not in forms


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
