"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is one or more 64-bit words, as many as the longest code has; shorter ones end in zeros. It is cut into segments
of 16 bits, and each is an index of its own. In round r a query looks up the segment values that differ from its
own in r bits. After r rounds every code within ``segments * r - 1`` bits has been met, so a query stops
once its k-th verified distance is covered. In its last round it searches only as many segments as it still needs.

Equal codes are searched once and stand for all their rows, of which no more than the k + 1 lowest ids can
be among the k nearest. Ties go to the lower id. A row is not its own neighbour; rows with null ids or codes have and are
none. Rows that share an id and a code are one. Fewer than k neighbours come back only if there are no more.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.storage import run_dir
from .components import stored

_WIDTH = 16
_IN_WORD = 64 // _WIDTH


def sign_codes(vectors: Column) -> Column:
    """Codes of 64-bit words: bit i of word j tells whether component 64 j + i is above zero."""
    bit = lambda x, i: F.call_function("shiftleft", (F.coalesce(x, F.lit(0.0)) > 0).cast("long"), i)
    word = lambda start: F.aggregate(F.transform(F.slice(vectors, start, 64), bit), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    starts = F.sequence(F.lit(1), F.greatest(F.size(vectors), F.lit(1)), F.lit(64))
    return F.when(vectors.isNotNull(), F.transform(starts, word))


def _segment(words: list[Column], i: int) -> Column:
    return F.shiftrightunsigned(words[i // _IN_WORD], i % _IN_WORD * _WIDTH).bitwiseAND((1 << _WIDTH) - 1)


def _lowest(rows: DataFrame, by: str, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of each value of ``by``; partial results are cut before the shuffle."""
    place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("place", place).where(F.col("place") <= n)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, neighbour_id, distance) of the ``k`` nearest ``codes`` of each of ``queries`` (id, code).

    Codes are longs or arrays of longs.
    """
    spark: SparkSession = codes.sparkSession
    folder = run_dir(spark, "nearest_codes")
    listed = lambda df: df if df.schema["code"].dataType.typeName() == "array" else df.withColumn("code", F.when(F.col("code").isNotNull(), F.array("code")))
    codes, queries = listed(codes), listed(queries)
    longest = codes.select(F.size("code").alias("n")).unionByName(queries.select(F.size("code").alias("n"))).agg(F.max("n")).first()[0]
    n_words = max(longest or 1, 1)
    segments, bits = _IN_WORD * n_words, 64 * n_words
    words = lambda name: [F.get(name, F.lit(j)) for j in range(n_words)]
    padded = F.array(*(F.coalesce(w, F.lit(0).cast("long")) for w in words("code")))
    whole = lambda df: df.where("id is not null and code is not null").select("id", padded.alias("code")).distinct()
    members = stored(_lowest(whole(codes), "code", ["id"], k + 1).select("code", "id"), f"{folder}/members")
    asked = stored(whole(queries), f"{folder}/queries")
    different = members.select("code").distinct()
    parts = F.posexplode(F.array(*(_segment(words("code"), i) for i in range(segments)))).alias("segment", "value")
    index = stored(different.select("code", parts), f"{folder}/index")

    best = None
    open_codes = asked.select(F.col("code").alias("query")).distinct().withColumn("reach", F.lit(bits))
    for radius in range(_WIDTH + 1):
        # Segments before this one must be searched in this round to cover the k-th distance so far.
        needed = F.col("reach") - segments * radius + 1
        own = F.posexplode(F.array(*(_segment(words("query"), i) for i in range(segments)))).alias("segment", "own")
        probes = open_codes.where(needed > 0).select("query", "reach", own).where(F.col("segment") < F.col("reach") - segments * radius + 1)
        flips = spark.createDataFrame([(sum(1 << b for b in places),) for places in combinations(range(_WIDTH), radius)], "flip long")
        flips = flips.agg(F.collect_list("flip")).scalar()
        # A few queries make many probes: spread them first.
        probes = probes.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "query", "segment")
        probes = probes.select("query", "reach", "segment", "own", F.explode(flips).alias("flip"))
        met = probes.withColumn("value", F.col("own").bitwiseXOR(F.col("flip"))).join(index.hint("merge"), ["segment", "value"])
        difference = [a.bitwiseXOR(b) for a, b in zip(words("query"), words("code"), strict=True)]
        distance = sum((F.bit_count(w) for w in difference[1:]), F.bit_count(difference[0]))
        # Every pair counts at its closest segment alone, in the round of that segment's distance.
        first = F.least(*(F.bit_count(_segment(difference, i)) * segments + i for i in range(segments)))
        met = met.where((distance <= F.col("reach")) & (first == radius * segments + F.col("segment")))
        found = met.select("query", "code", distance.alias("distance")).join(members.hint("merge"), "code").select("query", "distance", "id")
        found = found if best is None else best.unionByName(found)
        best = stored(_lowest(found, "query", ["distance", "id"], k + 1).drop("place"), f"{folder}/best-{radius}")
        reach = best.groupBy("query").agg(F.when(F.count("*") > k, F.max("distance")).otherwise(bits).alias("reach"))
        open_codes = stored(
            open_codes.select("query").join(reach, "query", "left").select("query", F.coalesce("reach", F.lit(bits)).alias("reach"))
            .where(F.col("reach") >= segments * (radius + 1)),
            f"{folder}/open-{radius}",
        )
        if open_codes.isEmpty():
            break
    pairs = asked.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(best, "query").where("query_id <> id")
    return _lowest(pairs, "query_id", ["distance", "id"], k).select(
        "query_id", F.col("place").alias("rank"), F.col("id").alias("neighbour_id"), "distance"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth embedding, among all embeddings."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    codes = embeddings.select(F.col("vec_id").alias("id"), sign_codes(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % 20 == 0))
