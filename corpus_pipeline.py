"""Prepare a folder of documents for training: clean, deduplicate, decontaminate and pack them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envcube.llm.components import stored
from envcube.llm.decontamination import benchmark_hits
from envcube.llm.line_dedup import without_repeated_lines
from envcube.llm.near_duplicates import near_duplicates
from envcube.llm.packing import pack
from envcube.llm.tokens import tokenizer_file
from envcube.llm.toxicity import score_toxicity, train_toxicity
from envcube.plans.storage import run_dir


def _folded(docs: DataFrame) -> DataFrame:
    """doc_id, text and all else in one column, so that no name can clash with a column that a stage adds."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("rest"))


def _unfolded(folded: DataFrame, columns: list[str]) -> DataFrame:
    return folded.select(*((F.col("text") if c == "text" else F.col(f"rest.`{c}`")).alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that the toxicity model rejects."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _unfolded(score_toxicity(_folded(docs), model).where("toxicity < 0.5"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one; ``n_chars`` follows the text.

    A document that loses all its lines stays, with an empty text.
    """
    left = without_repeated_lines(_folded(docs))
    size = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("rest.n_chars"))
    size = size.cast(docs.schema["n_chars"].dataType)
    return _unfolded(left.withColumn("rest", F.col("rest").withField("n_chars", size)), docs.columns)


def _keys(docs: DataFrame) -> DataFrame:
    """A key and the text of each document; the key is never null, and differs where rows share an id but no text."""
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows beside their keys, so that no column's name can clash with the key's."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the lowest id, or one without an id if none has any.

    Different texts that share an id are different documents. Rows that agree in id and text are one.
    """
    groups = near_duplicates(_keys(docs)).select(F.col("doc_id").alias("key"), "component_id").distinct()
    ids = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id").distinct()
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).getField("key")
    first = groups.join(ids, "key").groupBy("component_id").agg(lowest.alias("key")).select("key")
    return _rows(docs).join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that hold a passage of a benchmark item, whether or not they have an id."""
    hits = benchmark_hits(_keys(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where(F.size("items") > 0)
    return _rows(docs).join(hits.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents that are left, with their token ids and places in the sequences."""
    return pack(docs, tokenizer_file(), end=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents``; each stage's result is written and read again."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
