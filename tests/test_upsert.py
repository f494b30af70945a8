"""Merging load batches into the keyed table of readings."""

from datetime import datetime

import pytest

from sparkfit.plans.readings import READING_COLUMNS, merge_batches, readings_upsert
from sparkfit.session import work_path


def reading(id, loaded, value):
    return dict(reading_id=id, series_id=1, taken_at=datetime(2026, 1, 1), loaded_at=loaded, value=value, note=None)


@pytest.fixture(scope="module")
def readings(spark):
    months = [datetime(2026, m, 3) for m in (1, 2, 3)]
    rows = [reading(1, months[0], 1.0), reading(1, months[2], 3.0), reading(1, months[1], 2.0), reading(2, months[1], 5.0),
            reading(2, months[1], 5.0), reading(3, None, 7.0), reading(4, None, 8.0), reading(4, months[0], 9.0),
            reading(5, months[0], float("nan"))]
    return spark.createDataFrame([tuple(r[c] for c in READING_COLUMNS) for r in rows],
                                 "reading_id long, series_id long, taken_at timestamp, loaded_at timestamp, value double, note string")


def values(table):
    return sorted((r["reading_id"], str(r["value"])) for r in table.collect())


WANTED = [(1, "3.0"), (2, "5.0"), (3, "7.0"), (4, "9.0"), (5, "nan")]


@pytest.mark.parametrize("stop", [1, 2, 3, 4])
def test_stop_after_any_batch(spark, readings, stop):
    state = work_path(spark, "upsert_test")
    merge_batches(spark, readings, state, at_most=stop)
    assert values(merge_batches(spark, readings, state)) == WANTED
    assert values(merge_batches(spark, readings, state)) == WANTED


def test_each_batch_updates_the_table(spark, readings):
    state = work_path(spark, "upsert_test")
    seen = [dict(values(merge_batches(spark, readings, state, at_most=1))).get(1) for _ in range(4)]
    assert seen == [None, "1.0", "2.0", "3.0"]


def test_readings_that_arrive_between_calls(spark, readings):
    state = work_path(spark, "upsert_test")
    merge_batches(spark, readings, state)
    later = [reading(1, datetime(2026, 3, 20), 4.0), reading(6, datetime(2026, 3, 21), 6.0), reading(7, None, 1.5), reading(8, datetime(2026, 1, 30), 2.5)]
    grown = readings.union(spark.createDataFrame([tuple(r[c] for c in READING_COLUMNS) for r in later], readings.schema))
    wanted = [(1, "4.0"), *WANTED[1:], (6, "6.0"), (7, "1.5"), (8, "2.5")]
    assert values(merge_batches(spark, grown, state)) == wanted
    assert values(merge_batches(spark, grown, state, at_most=0)) == wanted


def test_unfinished_merge_is_ignored(spark, readings):
    state = work_path(spark, "upsert_test")
    merge_batches(spark, readings, state, at_most=2)
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state}/through-20260301-cut")
    files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(files)
    assert values(merge_batches(spark, readings, state)) == WANTED


def test_repeated_job(spark, sf0001):
    state = work_path(spark, "upsert_test")
    first = readings_upsert(spark, sf0001, state_dir=state)
    again = readings_upsert(spark, sf0001, state_dir=state)
    assert first.count() == again.count() == spark.read.parquet(f"{sf0001}/readings.parquet").select("reading_id").distinct().count()
    assert first.exceptAll(again).isEmpty()
