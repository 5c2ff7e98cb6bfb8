"""The four-report run: files, headers, reruns and missing inputs."""

from __future__ import annotations

import glob

import pytest

from lexiscan.plans import reports
from lexiscan.sources import schemas
from lexiscan.sources.readers import table_path

NAMES = ["tweets", "positive_lexicon", "negative_lexicon", "news_responses", "search_terms"]


def _files(root: str) -> dict[str, str]:
    out = {}
    for name in ["sentiment", "idf", "frequency", "article"]:
        parts = sorted(glob.glob(f"{root}/{name}/part-*.csv"))
        assert len(parts) == 1
        out[name] = open(parts[0], encoding="utf-8").read()
    return out


def test_reports_are_written_once_per_folder_and_rerun_identically(spark, data_dir, scratch):
    inputs = {n: table_path(f"{data_dir}/sf0.001", n) for n in NAMES}
    counts = {r["report"]: r["rows"] for r in reports.analysis_run(spark, inputs, scratch).collect()}
    first = _files(scratch)
    reports.analysis_run(spark, inputs, scratch).collect()
    assert _files(scratch) == first
    assert first["sentiment"].splitlines()[0] == "tweetNumber,tweet,positiveWords,negativeWords,polarity"
    assert first["idf"].splitlines()[0].startswith("totalDocuments,searchQuery,documentFrequency")
    assert counts["idf"] == len(first["idf"].splitlines()) - 1


def test_empty_report_keeps_its_header(spark, data_dir, scratch):
    inputs = {n: table_path(f"{data_dir}/sf0.001", n) for n in NAMES}
    counts = {r["report"]: r["rows"] for r in reports.analysis_run(spark, inputs, scratch, focus_term="zzzz").collect()}
    assert counts["frequency"] == 0 and counts["article"] == 0
    files = _files(scratch)
    assert files["frequency"].strip() == "articleNumber,frequency,totalWordsInArticle"
    assert files["article"].strip() == "content,description,title"


def test_many_tasks_count_the_rows_of_a_long_report(spark, scratch):
    # Posts, articles and terms made up for the test; every tenth post has no word.
    tables = {
        "tweets": [{"tweet_id": i, "text": f"good {'day ' * (i % 7)}" if i % 10 else "12 34"} for i in range(3000)],
        "positive_lexicon": [{"word": "good", "line_no": 1}],
        "negative_lexicon": [{"word": "bad", "line_no": 1}],
        "news_responses": [{"response_id": 1, "status": "ok", "articles": [{"title": "Canada", "content": "two\n\nlines"}]}],
        "search_terms": [{"term_id": 1, "term": "canada"}, {"term_id": 2, "term": "two\nlines"}],
    }
    inputs = {name: f"{scratch}/{name}" for name in tables}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(inputs[name])
    counts = reports.analysis_run(spark, inputs, f"{scratch}/out")
    assert {r.report: r.rows for r in counts.collect()} == {"sentiment": 3000, "idf": 2, "frequency": 1, "article": 1}

    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.sparkContext.setJobGroup("count", "rows of the sentiment report")
    try:
        assert counts.where("report = 'sentiment'").first().rows == 3000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("count") for s in tracker.getJobInfo(job).stageIds]
    assert max(info.numTasks for info in map(tracker.getStageInfo, stages) if info) > 10


def test_missing_input_fails_clearly(spark, data_dir, scratch):
    inputs = {n: table_path(f"{data_dir}/sf0.001", n) for n in NAMES}
    inputs["tweets"] = f"{scratch}/absent.parquet"
    with pytest.raises(FileNotFoundError, match="tweets"):
        reports.analysis_run(spark, inputs, scratch)
