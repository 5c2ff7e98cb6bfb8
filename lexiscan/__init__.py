"""lexiscan: word-list sentiment and corpus term statistics as Spark DataFrame jobs.

The library cleans and tokenizes social posts, labels them Positive, Negative or
Neutral against two word lists, and measures search terms across a corpus of
news articles (document frequency, IDF, per-article frequency, TF-IDF, densest
article).  Around that core sit ingestion, quarantine, merge, streaming,
graph, sketch and model jobs over the same tables.

Layout:

- ``lexiscan.functions``  column expressions (cleaning, tokens, scoring math)
- ``lexiscan.sources``    declared schemas, table readers, report and table sinks
- ``lexiscan.operators``  DataFrame -> DataFrame building blocks and reports
- ``lexiscan.plans``      jobs of ``(spark, root, ...)`` that read the tables
- ``lexiscan.streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
