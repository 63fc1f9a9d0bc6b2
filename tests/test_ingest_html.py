import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from envcube.operators import ingest
from envcube.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def _inputs(spark):
    t = lambda h: dt.datetime(2023, 1, 1, h, tzinfo=UTC)
    r = lambda d: dt.datetime(2023, 2, d, tzinfo=UTC)
    rows = [
        (1, "s", "Temp ", t(0), 1.0, "C", 1, r(1)),
        (1, "s", "temp", t(0), 2.0, "C", 1, r(3)),  # later revision wins
        (1, "s", "TEMP", t(0), 5.0, "C", 1, r(3)),  # same received_at: larger value wins
        (1, "s", "temp", t(0), 5.0, "C", 1, r(3)),  # exact repeat
        (1, "s", "temp", t(1), float("nan"), "C", 1, r(1)),  # quarantined
        (2, "s", "temp", t(1), 3.0, "C", 1, r(1)),  # unknown station
        (1, "s", "wind", t(1), 3.0, "C", 1, r(1)),  # unmapped code
        (1, "s", "temp", dt.datetime(2024, 1, 1, tzinfo=UTC), 7.0, None, None, r(2)),
    ]
    readings = spark.createDataFrame(rows, SCHEMAS["readings"])
    stations = spark.createDataFrame([(1, "s", "1", "n", 50.0, 10.0, 1.0, "DE", dt.date(2000, 1, 1), None)], SCHEMAS["stations"])
    code_map = spark.createDataFrame([("s", " temp", "temperature", "T", "C")], SCHEMAS["code_map"])
    return readings, stations, code_map


def _rows(df):
    return sorted((r.station_id, r.parameter, r.obs_time, r.value, r.received_at) for r in df.collect())


def test_ingest_merge_and_idempotence(spark, tmp_path):
    readings, stations, code_map = _inputs(spark)
    counts = ingest.ingest_readings(readings, stations, code_map, str(tmp_path / "all"), str(tmp_path / "q"))
    assert counts == {"read": 8, "kept": 2, "quarantined": 3}
    full = _rows(ingest.read_table(spark, str(tmp_path / "all")))
    assert [r[3] for r in full] == [5.0, 7.0]
    quarantine = {r.reason for r in spark.read.parquet(str(tmp_path / "q")).collect()}
    assert quarantine == {"missing value", "unknown station", "unmapped code"}

    # Existing table from the early rows, then the later rows as a batch, applied twice.
    early = readings.where(F.col("received_at") <= F.lit(dt.datetime(2023, 2, 1, tzinfo=UTC)))
    late = readings.where(F.col("received_at") > F.lit(dt.datetime(2023, 2, 1, tzinfo=UTC)))
    table = str(tmp_path / "merged")
    ingest.ingest_readings(early, stations, code_map, table, str(tmp_path / "q2"))
    for attempt in ("b1", "b1-again"):
        ingest.merge_batch(late, stations, code_map, table, str(tmp_path / "q3"), str(tmp_path / "stage"), attempt)
        assert _rows(ingest.read_table(spark, table)) == full
    assert ingest.merged_high_water(spark, table) == dt.datetime(2023, 2, 3, tzinfo=UTC)


def test_a_merge_reduces_its_batch_once(spark, tmp_path, monkeypatch):
    readings, stations, code_map = _inputs(spark)
    reduced, reduce = [], ingest.latest_per_key
    monkeypatch.setattr(ingest, "latest_per_key", lambda rows: reduced.append(rows) or reduce(rows))
    ingest.merge_batch(readings, stations, code_map, str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "stage"), "b1")
    assert len(reduced) == 1
    assert [r[3] for r in _rows(ingest.read_table(spark, str(tmp_path / "t")))] == [5.0, 7.0]


def test_readings_are_read_twice(spark, tmp_path):
    # Once for the good rows and once for the bad ones, whose pass also finds the counts and the partitions.
    readings, stations, code_map = _inputs(spark)
    passed = spark.sparkContext.accumulator(0)
    counted = spark.createDataFrame(readings.rdd.map(lambda r: passed.add(1) or r), SCHEMAS["readings"])
    table, q = str(tmp_path / "table"), str(tmp_path / "q")
    assert ingest.ingest_readings(counted, stations, code_map, table, q) == {"read": 8, "kept": 2, "quarantined": 3}
    assert passed.value == 2 * 8
    ingest.merge_batch(counted, stations, code_map, table, q, str(tmp_path / "stage"), "b1")
    assert passed.value == 4 * 8
    assert [r[3] for r in _rows(ingest.read_table(spark, table))] == [5.0, 7.0]


@pytest.mark.parametrize("rows", ["value is null", "isnan(value)"])  # no rows at all, and bad ones alone
def test_a_batch_without_good_rows_changes_nothing(spark, tmp_path, rows):
    readings, stations, code_map = _inputs(spark)
    table, q = str(tmp_path / "table"), str(tmp_path / "q")
    ingest.ingest_readings(readings, stations, code_map, table, q)
    before = _rows(ingest.read_table(spark, table))
    ingest.merge_batch(readings.where(rows), stations, code_map, table, q, str(tmp_path / "stage"), "b1")
    assert _rows(ingest.read_table(spark, table)) == before and ingest.merged_high_water(spark, table) is None


def test_a_reading_is_shuffled_without_a_second_copy(spark):
    readings, _, _ = _inputs(spark)
    plan = ingest.latest_per_key(readings)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("named_struct(") + plan.count("struct(") <= 1 and "max_by" not in plan


class Stop(Exception):
    """Stands for a lost driver."""


@pytest.mark.parametrize("point", ["before", "between delete and rename", "after"])
def test_a_stopped_merge_loses_nothing(spark, tmp_path, monkeypatch, point):
    readings, stations, code_map = _inputs(spark)
    cut = F.lit(dt.datetime(2023, 2, 1, tzinfo=UTC))
    table, args = str(tmp_path / "table"), (str(tmp_path / "q"), str(tmp_path / "stage"))
    ingest.ingest_readings(readings, stations, code_map, str(tmp_path / "all"), str(tmp_path / "aq"))
    ingest.ingest_readings(readings.where(F.col("received_at") <= cut), stations, code_map, table, str(tmp_path / "tq"))
    put = ingest._put_in_place

    def stopped(spark, staging, table_path, columns):
        if point == "between delete and rename":
            for part in (tmp_path / "table").glob("source=*/obs_year=*"):
                shutil.rmtree(part)  # as a swap does that got half way
        elif point == "after":
            put(spark, staging, table_path, columns)
        raise Stop

    late = readings.where(F.col("received_at") > cut)
    monkeypatch.setattr(ingest, "_put_in_place", stopped)
    with pytest.raises(Stop):
        ingest.merge_batch(late, stations, code_map, table, *args, "b1")
    monkeypatch.setattr(ingest, "_put_in_place", put)
    # The restarted loader sends everything again, under the same name.
    ingest.merge_batch(readings, stations, code_map, table, *args, "b1", in_order=True)
    assert _rows(ingest.read_table(spark, table)) == _rows(ingest.read_table(spark, str(tmp_path / "all")))


def test_stream_loader_equals_full_load(spark, tmp_path):
    from envcube.streaming import readings as readings_stream

    readings, stations, code_map = _inputs(spark)
    src = tmp_path / "landing"
    readings.repartition(3).write.parquet(str(src))
    out = readings_stream.load_readings_stream(
        spark, str(src), stations, code_map, str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck")
    )
    ingest.ingest_readings(readings, stations, code_map, str(tmp_path / "full"), str(tmp_path / "fq"))
    assert _rows(out) == _rows(ingest.read_table(spark, str(tmp_path / "full")))
    assert len(list((tmp_path / "q").glob("batch_id=*"))) == 1  # all files that wait are merged at once


# Landing pages below are made up for the test.
PAGE = (
    '<html><body><a href="data/2023_t.zip">a</a><a class="x" href=\'/abs/2022.ZIP\'>b</a>'
    '<a href="http://other.example.org/f.zip">c</a><a href="readme.txt">d</a>'
    '<a href="?p=123&q=1">e</a><a href="list?p=456">f</a><a href="x?q=1">g</a><a href="y?p=789">h</a>'
    '<span class="w1">101</span><span class="w1"> Opole </span><span class="w1">x2</span><span class="w1">Bad</span>'
    '<span class="w1">7</span>'
    '<table><tr><th>Rok</th><th>pH</th></tr><tr><td>a</td><td>b</td><td>c</td>'
    + "".join(f"<td> v{i} </td>" for i in range(10))
    + "</tr></table></body></html>"
)


def _pages(spark):
    return spark.createDataFrame([(1, "http://site.example.com/dir/page.html", PAGE), (2, "http://e.example.com/", None)],
                                 SCHEMAS["pages"])


def test_full_ties_do_not_depend_on_row_order(spark):
    # Same key, time and value; the spellings of the code and the units differ.
    t0 = dt.datetime(2023, 1, 1, tzinfo=UTC)
    rec = dt.datetime(2023, 1, 2, tzinfo=UTC)
    tied = [(1, "s", "Temp", t0, 4.0, None, 3, rec), (1, "s", "temp ", t0, 4.0, "C", None, rec), (1, "s", "TEMP", t0, 4.0, "C", 2, rec)]
    picked = set()
    for order in (tied, tied[::-1], [tied[1], tied[0], tied[2]]):
        df = spark.createDataFrame(order, SCHEMAS["readings"]).repartition(3)
        out = ingest.latest_per_key(df.withColumn("parameter", F.lower(F.trim("parameter")))).collect()
        assert len(out) == 1
        picked.add((out[0].unit, out[0].quality))
    assert picked == {("C", 2)}


def test_a_damaged_table_is_not_taken_for_an_empty_one(spark, tmp_path):
    readings, stations, code_map = _inputs(spark)
    table = tmp_path / "table"
    table.mkdir()
    (table / "part-0.parquet").write_bytes(b"not a Parquet file")  # made up for the test
    with pytest.raises(Exception, match="(?i)parquet"):
        ingest.merge_batch(readings, stations, code_map, str(table), str(tmp_path / "q"), str(tmp_path / "s"), "b")
