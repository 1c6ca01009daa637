"""Helpers that the corpus operators share: stored intermediate tables, ordered parts, id hashing."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatch.session import ship_package, work_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, which cuts its lineage.

    Later stages survive the loss of executors without repeating earlier ones.
    """
    path = work_dir(df.sparkSession, name)
    for open_ in _passing:
        open_.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_passing: list[list[str]] = []


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[list[str]]:
    """At the end of this block, remove the tables that ``stored`` wrote within it.

    Yields the list of their folders; those taken out of it stay.
    """
    made: list[str] = []
    _passing.append(made)
    try:
        yield made
    finally:
        _passing[:] = [x for x in _passing if x is not made]
        for path in made:
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


_kept: list[Callable] = []
_stage: list[int] = []


def kept_in_stage(size: int) -> Callable:
    """Like ``lru_cache``, for what all tasks of a stage share; the next stage starts without it."""
    def keep(function: Callable) -> Callable:
        _kept.append(lru_cache(size)(function))
        return _kept[-1]

    return keep


def _forget_other_stages() -> None:
    """Workers outlive their stage, so what an earlier one kept in memory goes back to the system."""
    stage = TaskContext.get().stageId()
    if _stage and _stage != [stage]:
        for function in _kept:
            function.cache_clear()
        pa.default_memory_pool().release_unused()
        try:
            ctypes.CDLL(None).malloc_trim(0)
        except (AttributeError, OSError):
            pass  # only some C libraries can give back memory on demand
    _stage[:] = [stage]


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_other_stages()
        yield from function(batches)

    return df.mapInArrow(rows, schema)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 512) -> Iterator[None]:
    """Jobs run in this block hand texts to Python workers ``rows`` at a time.

    Executor and worker both hold whole batches, so large ones of long texts take
    memory that the work itself needs.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound a worker's memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def bucket_of_five(doc_id: str = "doc_id") -> Column:
    """crc32 of the id's decimal text modulo 5; 0 marks the held-out fifth."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows without an id count as not held out, yet nothing is learned from them."""
    return F.coalesce(bucket_of_five(doc_id) == 0, F.lit(False))


def parts_of(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def order_bounds(df: DataFrame, key: str, parts: int) -> list[int]:
    """At most ``parts - 1`` values of ``key`` that split the rows about evenly."""
    shares = [i / parts for i in range(1, parts)]
    if not shares:
        return []
    found = df.agg(F.percentile_approx(key, shares, max(10_000, 20 * parts)).alias("b")).first()["b"]
    return sorted(set(found or []))


def part_number(key: str, bounds: list[int]) -> Column:
    """How many bounds are at or below ``key``: parts ascend with the key, null comes first."""
    if not bounds:
        return F.lit(0)
    values = F.lit(bounds).cast("array<bigint>")
    return F.coalesce(F.size(F.filter(values, lambda b: b <= F.col(key))), F.lit(0))
