"""Remove lines that repeat an earlier line of the corpus, word for word or nearly.

An exact set-similarity join over the distinct words of each line, in DataFrame operations alone:

1. Lines with equal sets of words are joined first, so that a line that half the corpus shares is compared once.
2. The words of a line are dealt over parts by their hashes. Two lines of similarity ``SIMILARITY`` differ in fewer words
   than there are parts, so they agree in all words of at least one part: equal parts are the keys under which lines meet.
3. Under each shared part, all lines are compared with its earliest and its most copied line. That settles
   large groups of variants without comparing their members with each other.
4. Lines that are still unmatched are compared with all earlier lines under their parts. Length and the parities of the
   words' hashes rule out most pairs before their texts are compared.

Lines come in the order of doc_id, null first, of their place in the text and, where rows share an id, of a
hash of the row. A line goes if an earlier one of Jaccard similarity ``SIMILARITY`` or more exists, whether that one
stays or not; the first of a group always stays. Words stand between white space, without regard to case, so short lines
and those of scripts without blanks go if an earlier one has the same words. Lines without words stay. Null texts
stay null. Rows that agree in doc_id and text count as one row and come out alike. An empty table stays empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.storage import run_dir
from .components import discard, stored

SIMILARITY = 0.9
#: Lines of fewer different words resemble none but those with the same words.
LEAST_SIZE = next(n for n in range(1, 1000) if n / (n + 1) >= SIMILARITY - 1e-9)
#: Lines of up to so many times ``LEAST_SIZE`` words, exclusive, have as many parts at least. Similar lines differ in one word at
#: most for every ``LEAST_SIZE`` words of the shorter one.
PARTS = [2]
while PARTS[-1] * LEAST_SIZE < 1 << 30:
    PARTS.append(max(PARTS[-1] + 1, PARTS[-1] * 13 // 10))
#: White space other than the blank and the line feed.
_SPACES = "\t\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def _words(text: Column) -> Column:
    """Hashes of the words of a text, repeated ones included."""
    plain = F.translate(F.lower(text), _SPACES + "\n", " " * (len(_SPACES) + 1))
    return F.array_remove(F.transform(F.split(plain, " "), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))


def _blank(line: Column) -> Column:
    return F.trim(F.translate(line, _SPACES, " " * len(_SPACES))) == ""


def _number_of_parts(size: Column) -> Column:
    return reduce(lambda when, p: when.when(size < p * LEAST_SIZE, p), PARTS, F)


def _parts(n: str) -> Column:
    """Hashes of the ``n`` parts of the sorted set ``words``.

    Words are dealt in two steps of about the square root of ``n`` each, so that a long line is not read once for each part.
    """
    deal = lambda ws, place, many: F.transform(F.sequence(F.lit(0), F.col(many) - 1), lambda i: F.filter(ws, lambda w: place(w) == i))
    coarse = deal(F.col("words"), lambda w: F.pmod(w, F.col(f"{n}_steps")), f"{n}_steps")
    coarse = F.when(F.col(f"{n}_steps") == 1, F.array("words")).otherwise(coarse)
    fine = F.transform(coarse, lambda ws: deal(ws, lambda w: F.pmod(F.shiftright(w, 20), F.col(f"{n}_inner")), f"{n}_inner"))
    return F.transform(F.flatten(fine), lambda ws, i: F.xxhash64(F.col(n), i, ws))


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """Each different set of words with its first place, number of copies, size, parities and parts.

    The shorter of two lines sets the number of parts. Lines just long enough for more parts are therefore also cut into the
    number that slightly shorter ones have.
    """
    words = F.sort_array(F.array_distinct(_words(F.col("text"))))
    ordered = lines.select(F.struct("doc_id", "line", "key").alias("at"), words.alias("words"))
    sized = ordered.select("*", F.size("words").alias("size"))
    sized = sized.select("*", _number_of_parts(F.col("size")).alias("own"), _number_of_parts(F.ceil(F.col("size") * SIMILARITY - 1e-9)).alias("less"))
    for n in ("own", "less"):
        sized = sized.withColumn(f"{n}_steps", F.floor(F.sqrt(n)).cast("int"))
        sized = sized.withColumn(f"{n}_inner", F.ceil(F.col(n) / F.col(f"{n}_steps")).cast("int"))
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(63).cast("int"))
    parts = F.when(F.col("own") == F.col("less"), _parts("own")).otherwise(F.concat(_parts("own"), _parts("less")))
    measured = sized.select(
        F.xxhash64("words").alias("set"),
        "at",
        "size",
        F.aggregate("words", F.lit(0).cast("long"), lambda a, w: a.bitwiseXOR(bit(w))).alias("bits"),
        F.when(F.col("size") >= LEAST_SIZE, parts).alias("parts"),
    )
    same = [F.any_value(c).alias(c) for c in ("size", "bits", "parts")]
    # Lines without words go last: Spark would split all lines twice to drop them first.
    return measured.groupBy("set").agg(F.min("at").alias("at"), F.count("*").cast("int").alias("copies"), *same).where("size > 0")


def _may_agree() -> Column:
    """Whether sizes and parities (``bits`` and ``other_bits``) leave room for the similarity.

    Each word that only one of the lines has turns one bit.
    """
    both = F.col("size") + F.col("other_size")
    common = F.ceil(SIMILARITY / (1 + SIMILARITY) * both - 1e-9)
    apart = F.greatest(F.abs(F.col("size") - F.col("other_size")), F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))))
    return apart <= both - 2 * common


def _similar(pairs: DataFrame, distinct: DataFrame, documents: DataFrame, path: str) -> DataFrame:
    """Sets of the later lines of those ``pairs`` (a, b) that reach the similarity, stored at ``path``."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    needed = distinct.select("set", "at").join(needed, "set", "left_semi")
    # Texts are read from the documents and cut to the lines in question before anything is shuffled by line.
    places = needed.groupBy("at.key").agg(F.collect_list(F.struct("at.line", "set", "at")).alias("places"))
    found = documents.select("key", "text").join(places, "key").select(F.split("text", "\n").alias("lines"), F.inline("places"))
    found = found.select("set", "at", F.array_distinct(_words(F.get("lines", F.col("line")))).alias("words"))
    texts = stored(found.dropDuplicates(["set"]), f"{path}-texts")  # equal rows bring equal lines
    side = lambda name: texts.select(F.col("set").alias(name), F.col("at").alias(f"{name}_at"), F.col("words").alias(f"{name}_words"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("a_words", "b_words"))
    union = F.size("a_words") + F.size("b_words") - common
    later = F.when(F.col("a_at") > F.col("b_at"), F.col("a")).otherwise(F.col("b"))
    found = stored(both.where(common >= SIMILARITY * union - 1e-9).select(later.alias("set")).distinct(), path)
    discard(documents.sparkSession, f"{path}-texts")
    return found


def kept_lines(documents: DataFrame) -> DataFrame:
    """(key, kept): for each row of ``documents`` (key, doc_id, text) its lines with words that stay, by place."""
    spark = documents.sparkSession
    folder = run_dir(spark, "line_dedup")
    lines = documents.select("key", "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    distinct = stored(_distinct_lines(lines), f"{folder}/distinct")

    # Both the leaders of a part and its lines are taken from this one shuffle.
    columns = ["set", "size", "bits"]
    parts = distinct.select(*columns, F.col("at.doc_id").alias("doc"), "copies", F.explode("parts").alias("part")).repartition("part")
    leaders = parts.groupBy("part").agg(
        F.min(F.struct("doc", *columns)).alias("earliest"), F.max(F.struct("copies", *columns)).alias("commonest"), F.count("*").alias("n")
    )
    shared = stored(parts.join(leaders.where("n > 1"), "part"), f"{folder}/shared")
    leader = lambda name: F.struct(*(F.col(f"{name}.{c}").alias(c) for c in columns))
    led = shared.select(*columns, F.explode(F.array(leader("earliest"), leader("commonest"))).alias("leader"))
    led = led.select(*columns, *(F.col(f"leader.{c}").alias(f"other_{c}") for c in columns))
    led = led.where((F.col("set") != F.col("other_set")) & _may_agree())
    led = stored(led.select(F.least("set", "other_set").alias("a"), F.greatest("set", "other_set").alias("b")).distinct(), f"{folder}/led")
    settled = _similar(led, distinct, documents, f"{folder}/settled")

    # Where two lines share a part, one of them is the earliest: that pair is settled.
    open_parts = shared.where("n > 2").select("part", "doc", *columns)
    later = open_parts.join(settled, "set", "left_anti")
    earlier = open_parts.select("part", *(F.col(c).alias(f"other_{c}") for c in ("doc", *columns)))
    before = F.col("other_doc").isNull() | (F.col("other_doc") <= F.col("doc"))  # within a document, their places decide later
    close = before & (F.col("set") != F.col("other_set")) & _may_agree()
    open_pairs = later.join(earlier, "part").where(close).select(F.col("set").alias("a"), F.col("other_set").alias("b")).distinct()
    open_pairs = stored(open_pairs, f"{folder}/open")
    discard(spark, f"{folder}/shared", f"{folder}/led")
    matched = settled.unionByName(_similar(open_pairs, distinct, documents, f"{folder}/matched"))
    stays = distinct.select("set", "at").join(matched, "set", "left_anti")
    return stays.groupBy("at.key").agg(F.collect_list("at.line").alias("kept"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with the texts that are left, and ``removed_lines`` (long) in place of any of that name."""
    columns = [c for c in documents.columns if c.lower() != "removed_lines"]
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("__key"), F.struct(*columns).alias("__row"))
    kept = kept_lines(documents.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text"))
    both = keyed.join(kept.withColumnRenamed("key", "__key"), "__key", "left")
    lines = F.split("__row.text", "\n")
    stays = lambda line, i: F.coalesce(F.array_contains("kept", i), F.lit(False)) | _blank(line)  # the quicker test first
    both = both.withColumn("__left", F.filter(lines, stays))
    text = F.array_join("__left", "\n")
    return both.select(
        *((text if c == "text" else F.col(f"__row.`{c}`")).alias(c) for c in columns),
        F.coalesce(F.size(lines) - F.size("__left"), F.lit(0)).cast("long").alias("removed_lines"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(documents)
