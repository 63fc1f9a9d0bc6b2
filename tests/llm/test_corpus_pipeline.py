import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, key string, row int, toxicity string, removed_lines string"


def _text(seed: int, n: int = 60) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(5000)}" for _ in range(n)]


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made", len(t or ""), f"k{n}", n, "own", "own") for n, (i, t) in enumerate(rows)], COLUMNS)


def test_contaminated_documents_go_with_or_without_an_id(spark, tmp_path):
    item = " ".join(_text(1, 20))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak, clean = f"{' '.join(_text(2))} {item}", " ".join(_text(3))
    docs = _documents(spark, [(1, leak), (None, leak), (1, clean), (None, clean), (2, None), (None, None), (3, "")])
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert left.schema == docs.schema
    assert sorted(r.row for r in left.collect()) == [2, 3, 4, 5, 6]


def test_one_of_each_group_of_near_duplicates_stays(spark, tmp_path):
    first, other, third = _text(4), _text(5), _text(6)
    near = " ".join([*first[:-1], "changed"])
    rows = [(7, " ".join(first)), (3, near), (None, near), (7, " ".join(other)), (None, " ".join(third)), (None, " ".join(third)), (8, None), (9, "")]
    docs = _documents(spark, rows)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert left.schema.names == docs.schema.names
    found = sorted((r.doc_id or 0, r.text or "") for r in left.collect())
    assert found == sorted([(3, near), (7, " ".join(other)), (0, " ".join(third)), (8, ""), (9, "")])


def test_empty_tables_stay_empty(spark, tmp_path):
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _documents(spark, [(1, "a")]).where("doc_id = 0")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        assert stage(spark, docs, str(tmp_path)).count() == 0


def test_whole_pipeline_packs_clean_documents_once(spark, tmp_path):
    item = " ".join(_text(10, 20))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # Made-up words stand for toxic language.
    vile = lambda i: " ".join([*_text(i, 30), *["vilest", "vicious"] * 4])
    rows = [(i, vile(100 + i) if i % 4 == 0 else " ".join(_text(100 + i))) for i in range(200)]
    rows += [(300, rows[1][1]), (301, f"{' '.join(_text(11))} {item}"), (302, " ".join(_text(12)))]
    _documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = {r.doc_id: r.doc_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed.pop(300) == 1  # its only line was a repeat, so that the end of the document is left
    assert set(packed) == {i for i in range(200) if i % 4} | {302}
    assert min(packed.values()) > 60


def test_columns_named_like_those_of_a_stage_keep_their_values(spark, tmp_path):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = _documents(spark, [(1, "one two\nthree four"), (2, "one two\nfive six"), (None, None)])
    left = corpus_pipeline.drop_repeated_lines(spark, corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)), str(tmp_path))
    assert left.schema.names == docs.schema.names
    found = {r.row: (r.text, r.n_chars, r.toxicity, r.removed_lines) for r in left.collect()}
    assert found == {0: ("one two\nthree four", 18, "own", "own"), 1: ("five six", 8, "own", "own"), 2: (None, 0, "own", "own")}
