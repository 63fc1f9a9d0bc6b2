"""Connected components of a link table, by contraction in a few rounds.

Every round draws a new random order of the nodes. Each node moves to the first of itself and
its neighbours, which leaves a constant share of the nodes on average, whatever the shape
of the components. Rounds are written to the shared folder, so a lost executor repeats one
round at most. Nothing is gathered in one task or on the driver but the count of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.storage import run_dir


_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back: later steps no longer repeat its work.

    Nor do they need its shuffle files, which Spark therefore removes once the table is written.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN_UP)
    conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, *paths: str) -> None:
    """Delete tables that ``stored`` wrote in this run and that no later step reads."""
    for path in paths:
        where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every node of ``links`` (a long, b long); a component is its lowest id.

    Loops, repeated links and links in both directions do no harm; null ends are left out.
    """
    spark: SparkSession = links.sparkSession
    folder = run_dir(spark, "components")
    ends = links.where("a is not null and b is not null").select(F.col("a").cast("long"), F.col("b").cast("long"))
    left = stored(ends.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"{folder}/links-0")
    nodes = stored(ends.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{folder}/nodes")
    turn, rounds = 0, []
    while not left.isEmpty():
        turn += 1
        place = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("at"), F.col(c).alias("to"))
        both = left.select("a", "b").unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = F.least(F.min(place("b")), F.first(place("a")))
        moves = stored(both.groupBy("a").agg(nearest.getField("to").alias("to")), f"{folder}/moves-{turn}")
        rounds.append(moves)
        first, second = (moves.select(F.col("a").alias(c), F.col("to").alias(f"{c}_to")) for c in ("a", "b"))
        moved = left.join(first, "a").join(second, "b").where("a_to <> b_to")
        left = stored(
            moved.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), f"{folder}/links-{turn}"
        )
    # Every round moves only what still had links, so following the moves from the last round back costs little more than the first.
    labels = None
    for turn, moves in reversed(list(enumerate(rounds))):
        if labels is None:
            labels = moves.select(F.col("a").alias("id"), F.col("to").alias("label"))
        else:
            later = labels.withColumnRenamed("id", "to")
            labels = moves.join(later, "to", "left").select(F.col("a").alias("id"), F.coalesce("label", "to").alias("label"))
        labels = stored(labels, f"{folder}/labels-{turn}")
    if labels is None:
        return nodes.select("id", F.col("id").alias("component"))
    nodes = nodes.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
    lowest = nodes.groupBy("label").agg(F.min("id").alias("component"))
    return nodes.join(lowest, "label").select("id", "component")
