"""Jobs: functions of ``(spark, root, ...)`` that read the tables under ``root``
and return the result DataFrame.  ``root`` is a folder holding one Parquet
table per input (``tweets.parquet``, ``news_responses.parquet``, ...)."""
