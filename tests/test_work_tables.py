"""Tables for later steps can be read back, and only they are removed."""

import pytest
from pyspark.sql import functions as F

from sparkfit.sources.sinks import FREE_SHUFFLES, WorkTables


def test_tables_are_read_back_and_removed(spark):
    before = spark.conf.get(FREE_SHUFFLES)
    work = WorkTables(spark, "test")
    first, second = (work.write(spark.range(100).groupBy((F.col("id") % k).alias("k")).count()) for k in (3, 7))
    assert (first.count(), second.count(), spark.conf.get(FREE_SHUFFLES)) == (3, 7, before)
    files = first.inputFiles()
    work.remove(first)
    assert files and second.count() == 7
    with pytest.raises(Exception):
        spark.read.parquet(files[0]).count()
    with pytest.raises(KeyError):
        work.remove(spark.range(1))
