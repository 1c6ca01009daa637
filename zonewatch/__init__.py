"""zonewatch: outbreak-surveillance analytics on Apache Spark.

The package turns raw landed report fragments (situation reports, response
indicators, mobility, population, travel-time matrices, boundaries and news
bulletins) into clean zone-by-day panels, features, data-quality profiles,
model scores and a ranked early-warning watchlist.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst and adaptive query execution choose the physical plan.

Layout:

* ``functions``  Column-level helpers (name folding, date and number parsing,
  bulletin text rules, display formats).
* ``sources``    Declared schemas for the landing tables, fragment parsers,
  attribute readers, the landing manifest and table sinks.
* ``operators``  Panel assembly, time-series windows, proximity, profiles,
  epidemic summaries, gazetteer matching, models, incremental merges and the
  served snapshot.
* ``plans``      Named jobs: each takes ``(spark, data_dir)`` and returns the
  DataFrame of one query over the landing tables in ``data_dir``.
* ``streaming``  Structured Streaming refreshes driven by ``foreachBatch``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
