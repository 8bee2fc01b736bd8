"""feedframe: turn raw weather-feed data into analysis-ready tables with Spark.

The library is a set of plain functions over ``DataFrame`` and ``Column``:

* ``feedframe.functions``  column expressions (JSON decoding, unit and time
  conversion, tokenizing, URLs, distances),
* ``feedframe.operators``  table-to-table operators (reply filters,
  observation flattening, word counts, named values, previews, statistics),
* ``feedframe.sources`` / ``feedframe.sinks``  readers and writers (CSV,
  text, HTTP, snapshots, day partitions),
* ``feedframe.streaming``  Structured Streaming jobs over arriving files and
  replies,
* ``feedframe.plans``  ready-made jobs that read a folder of Parquet tables
  and return one result table each.

Every function uses the caller's ``SparkSession`` and leaves its settings
alone; planning and execution are left to Catalyst.
"""

__version__ = "0.1.0"
