"""Manifests against trees built in plain Python. All rows are made up for the tests."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from envcube.llm import merkle_manifest
from envcube.llm.merkle_manifest import manifest, proof_digest, row_digest, verified


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(nodes):
    """Root of a list of digests, and the siblings of each on its way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.extend(nodes[i ^ 1 : (i ^ 1) + 1])
        nodes, at = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], paths


def expected(rows):
    key = lambda r: (r[1] is not None, r[1] or "")
    leaf = lambda r: sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
    groups = []
    for _, members in groupby(sorted(rows, key=key), key):
        ordered = sorted(((r[0] is not None, r[0] or 0, leaf(r)) for r in members))
        groups.append(([(i if known else None, d) for known, i, d in ordered], *climb([d for *_, d in ordered])))
    root, paths = climb([subroot for _, subroot, _ in groups])
    return [
        (i, digest, subroot, root, sha(*own, *path))
        for (members, subroot, owns), path in zip(groups, paths)
        for (i, digest), own in zip(members, owns)
    ]


def made(spark, rows, schema="doc_id long, lang string, text string"):
    docs = spark.createDataFrame(rows, schema)
    leaves = docs.withColumn("leaf", row_digest(*map(F.col, ("doc_id", "lang", "text"))))
    return manifest(leaves, "lang", ["doc_id"])


@pytest.mark.parametrize("step, sizes", [(5, {"de": 1}), (2, {None: 3, "": 1, "de": 37, "en": 1100, "日": 2, "éa": 5})])
def test_roots_and_proofs_equal_plain_trees(spark, monkeypatch, step, sizes):
    monkeypatch.setattr(merkle_manifest, "STEP", step)  # lower steps make more joins
    rows = [(i * 7 % 1009 + 10_000 * k, lang, f"text {i}") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, "de", None), (None, "de", ""), (4, "de", "again"), (4, "de", "again")]
    found = made(spark, rows).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof"))).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected(rows)))


def test_only_tampered_rows_fail(spark):
    rows = made(spark, [(i, "en" if i % 3 else "fr", f"text {i}") for i in range(100)])
    changed = row_digest(F.col("doc_id"), F.col("lang"), F.lit("other"))
    rows = rows.withColumn("claimed", F.when(F.col("doc_id") % 10 == 0, changed).otherwise(F.col("leaf")))
    assert {r.doc_id for r in verified(rows, "claimed").where("not verified").collect()} == set(range(0, 100, 10))


def test_columns_with_clashing_names(spark):
    rows = made(spark, [(1, "en", "a", 1, "x", 5), (2, "en", "b", 2, "y", 6)], "doc_id long, lang string, text string, root int, tree string, _at int")
    assert {(r.doc_id, r.tree, r._at) for r in rows.collect()} == {(1, "x", 5), (2, "y", 6)}
    assert rows.select("root").distinct().count() == 1


def test_empty_table(spark):
    assert made(spark, []).count() == 0
