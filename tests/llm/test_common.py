"""Helpers that the corpus operators share."""

import pyarrow as pa

from zonewatch.llm.common import map_batches, small_batches


def test_workers_get_few_texts_at_a_time(spark):
    def sizes(batches):
        yield pa.record_batch([pa.array([b.num_rows for b in batches], pa.int64())], ["n"])

    rows, setting = spark.range(0, 3000, 1, 1), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    with small_batches(spark, 1000):
        assert [r["n"] for r in map_batches(rows, sizes, "n long").collect()] == [1000] * 3
    assert spark.conf.get(setting) == before
