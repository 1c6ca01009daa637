"""Table sinks: versioned publication of several tables together, and CSV
export with a header.

Publishing writes every table of a run into a new version folder and then
switches a small pointer file by rename, so readers see all the new tables
or none of them; earlier versions stay readable until removed by the owner.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT.json"


def publish_and_read(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Publish one table, replacing the version that readers saw before, and read it back."""
    publish_together({name: df}, out_dir)
    return read_published(df.sparkSession, out_dir, name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def replace_file(spark: SparkSession, new, current) -> None:
    """Rename the Hadoop path ``new`` to ``current`` in one step: readers find the old file or the new one."""
    jvm = spark.sparkContext._jvm
    overwrite = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    options[0] = overwrite
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri(),
        spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(new, current, options)


def publish_together(tables: dict[str, DataFrame | Callable[[], DataFrame]], out_dir: str,
                     csv: tuple[str, ...] = ()) -> str:
    """Write ``tables`` under a new version of ``out_dir`` and switch to it.

    The tables named in ``csv`` are also written as CSV with a header.  A table
    given as a function is made after those before it are written.
    """
    spark = next(iter(tables.values())).sparkSession
    version = uuid.uuid4().hex[:12]
    base = f"{out_dir.rstrip('/')}/v={version}"
    for name, df in tables.items():
        df = df() if callable(df) else df
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        if name in csv:
            df.write.mode("overwrite").option("header", True).csv(f"{base}/{name}_csv")
    fs, jvm = _fs(spark, out_dir)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{POINTER}.{version}.tmp")
    final = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{POINTER}")
    stream = fs.create(tmp, True)
    stream.write(bytearray(json.dumps({"version": version, "tables": sorted(tables)}).encode("utf-8")))
    stream.close()
    replace_file(spark, tmp, final)
    return base


def read_pointer(spark: SparkSession, path: str) -> dict:
    """The JSON line of a pointer file, wherever it is stored."""
    fs, jvm = _fs(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(jvm.org.apache.hadoop.fs.Path(path)), "UTF-8"))
    line = reader.readLine()
    reader.close()
    return json.loads(line)


def is_published(spark: SparkSession, out_dir: str) -> bool:
    fs, jvm = _fs(spark, out_dir)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{POINTER}"))


def read_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the current published version."""
    pointer = read_pointer(spark, f"{out_dir.rstrip('/')}/{POINTER}")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/v={pointer['version']}/{name}")
