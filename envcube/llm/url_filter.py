"""Judge page addresses by hand-written rules and by a tree of path templates for each host.

The first ``DEPTH`` segments of a path lead through the tree. A segment that holds a digit, or that
fewer than ``LITERAL`` of the pages at its branch share, is variable: it becomes a wildcard, and so does
the rest of the path. A branch therefore has at most ``1 / LITERAL`` named children. Sibling
templates whose shares of bad pages do not differ significantly are merged. A template is rejected
if its purity, the share of pages known to be bad, smoothed by the share among all pages, reaches ``REJECT``.

Pages that nothing is known about count as good. Null addresses and those without ``://`` have an empty host
and path and are judged as one template. Repeated pages are judged each for itself.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEPTH = 3
LITERAL = 0.05
#: Pages that the overall share of bad ones weighs as much as.
PRIOR = 10.0
#: Standard errors from which on two shares differ.
DIFFERENT = 2.0
REJECT = 0.5

#: Action, host and beginning of the path; subdomains are included.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def longest_rule(rules: tuple[tuple[str, str, str], ...], host: Column, path: Column) -> Column:
    """Name and action of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,action:string>")
    for action, at, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(at + start).alias("rule"), F.lit(action).alias("action"))).otherwise(found)
    return found


def path_templates(pages: DataFrame) -> DataFrame:
    """Templates of ``pages`` (host, path, bad) with their purity.

    Returns host, s1 to s3 (segments as in ``segments``), template and purity.
    """
    keys = ["host", *(f"s{i}" for i in range(1, DEPTH + 1))]
    tree = pages.select("host", *segments(F.col("path")), "bad").groupBy(keys).agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    above = ["host"]
    for i in range(1, DEPTH + 1):
        children = tree.groupBy(*above, f"s{i}").agg(F.sum("n").alias("own"))
        total = tree.groupBy(*above).agg(F.sum("n").alias("all"))
        named = children.join(total, above).where(F.col("own") >= LITERAL * F.col("all"))
        tree = tree.join(named.select(*above, f"s{i}", F.col(f"s{i}").alias(f"t{i}")), [*above, f"s{i}"], "left")
        tree = tree.withColumn(f"t{i}", F.coalesce(f"t{i}", F.lit("*")))
        above.append(f"t{i}")
    leaves = tree.groupBy(*above).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = tree.agg(F.sum("bad") / F.sum("n")).scalar()

    share = F.col("bad") / F.col("n")
    siblings = Window.partitionBy(*above[:-1]).orderBy(share, above[-1])
    before = lambda c: F.lag(c).over(siblings)
    pooled = (F.col("bad") + before("bad")) / (F.col("n") + before("n"))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / before("n")))
    apart = F.coalesce(share - before("bad") / before("n") > DIFFERENT * error, F.lit(False))
    groups = leaves.withColumn("apart", apart.cast("int")).withColumn("branch", F.sum("apart").over(siblings))
    merged = groups.groupBy(*above[:-1], "branch").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    purity = (F.col("bad") + PRIOR * overall) / (F.col("n") + PRIOR)
    judged = groups.select(*above, "branch").join(merged.select(*above[:-1], "branch", purity.alias("purity")), [*above[:-1], "branch"])
    return tree.join(judged, above).select(*keys, F.concat_ws("/", *above).alias("template"), "purity")


def segments(path: Column) -> list[Column]:
    """The first segments of a path, ``*`` for those with a digit, empty where the path has ended."""
    parts = F.split(F.regexp_replace(path, "^/", ""), "/")
    own = lambda i: F.coalesce(F.get(parts, F.lit(i)), F.lit(""))
    return [F.when(own(i).rlike("[0-9]"), "*").otherwise(own(i)).alias(f"s{i + 1}") for i in range(DEPTH)]


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id``, host, path, rule, verdict, template and purity of ``pages`` (page_id, url).

    Pages that a rule blocks are those known to be bad.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("fit", longest_rule(rules, F.col("host"), F.col("path")))
    templates = path_templates(split.withColumn("bad", F.coalesce((F.col("fit.action") == "block").cast("int"), F.lit(0))))
    keys = ["host", *(f"s{i}" for i in range(1, DEPTH + 1))]
    found = split.select("*", *segments(F.col("path"))).join(templates, keys, "left")
    own = F.when(F.col("purity") >= REJECT, "block").otherwise("allow")
    return found.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.action", own).alias("verdict"), "template", "purity"
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
