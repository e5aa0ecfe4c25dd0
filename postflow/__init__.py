"""postflow: stream and batch processing of short social posts on Apache Spark.

The package turns a feed of posts into messages on a topic, archives the raw
topic, keeps a keyed store of per-post hashtag summaries, and labels archived
English posts positive, negative or neutral from user-supplied word lists.

Layout:

* ``functions``  column expressions (JSON decoding, text rules, time formats)
* ``sources``    batch and streaming readers for tables, topics and archives
* ``sinks``      writers: line archive, summary store, sentiment table
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      complete batch jobs and reports over the post tables
* ``streaming``  Structured Streaming jobs (speed layer, windows, dedup)
"""

__version__ = "0.1.0"
