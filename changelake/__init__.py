"""changelake: a Spark-native pipeline for streams of wiki change events.

The library turns captured change feeds into topic messages, lands the
messages in a Parquet lake partitioned by event date and hour, and builds
hourly rankings, catalog tables and reports from the lake, the topic and the
raw change archive.  Everything is expressed with the DataFrame, Spark SQL
and Structured Streaming APIs so that Catalyst plans the work.

Layout:

- ``functions``: column expressions (hour keys, message decoding, feed frames).
- ``sources`` / ``sinks``: readers and writers (feed captures, topic, lake,
  catalog tables, delimited text).
- ``operators``: reusable DataFrame operators (top-k per group, self-join,
  sessions, sketches).
- ``plans``: the query plans, pure ``DataFrame -> DataFrame`` functions.
- ``streaming``: Structured Streaming jobs (landing, running counts).
- ``jobs``: runnable jobs taking ``(spark, tables_dir, ...)``.
"""

__version__ = "0.1.0"
