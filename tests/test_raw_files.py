"""Both analyses on raw files without ids, with expected values worked out by hand."""

from __future__ import annotations

import csv
import glob
import json

from conftest import rows_of
from lexiscan.plans import analytics, reports
from lexiscan.sources import readers as rd

# Posts, responses and word lists made up for the test.
POSTS = [
    "RT @fan: love it https://t.co/x1", None, "a", "12345 !!", "Good day", "The GREAT CAT in Toronto",
    "envious", "well-known café", "greatThanks", "", "😀", "envious",
]
NEWS = [
    {"status": "ok", "articles": [
        {"content": "Canada's Canadair jets", "description": None, "title": "Canada"},
        {"content": "Markets rose.", "description": "Business news", "title": "Daily"},
        {"content": "2020: study at Dalhousie", "description": "University of Halifax", "title": "Canada!"}]},
    {"articles": [
        {"content": "Canada", "description": "Canada", "title": "wins again"}, None,
        {"content": "Agribusiness grows", "description": "", "title": "Farms"},
        {"content": None, "description": None, "title": None}]},
    {"articles": []},
    {"status": "error"},
]
TERMS = ["canada", "Halifax", "dalhousie university", "business", "ottawa", " "]


def _write(path: str, lines: list[str]) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def _csv(folder: str) -> list[list[str]]:
    (part,) = glob.glob(f"{folder}/part-*.csv")
    with open(part, encoding="utf-8", newline="") as f:
        return list(csv.reader(f))


def test_reports_from_raw_files(spark, scratch):
    posts = _write(f"{scratch}/posts.json", [json.dumps({} if t is None else {"text": t}, ensure_ascii=False) for t in POSTS])
    news = _write(f"{scratch}/news.json", [json.dumps(r) for r in NEWS])
    positive = _write(f"{scratch}/positive.txt", ["love", "great", "well", "envious", "love"])
    negative = _write(f"{scratch}/negative.txt", ["envious", "sad"])
    terms = spark.createDataFrame([(i, t, None) for i, t in enumerate(TERMS, 1)], "term_id bigint, term string, added_at timestamp")
    out = f"{scratch}/reports"
    rows = reports.raw_file_run(spark, posts, news, positive, negative, terms, out).collect()

    labels = sorted((r.row_no, r.label) for r in rows if r.report == "sentiment" and r.row_no)
    assert labels == [(1, "Positive"), (2, "Neutral"), (3, "Neutral"), (4, "Neutral"), (5, "Positive"), (6, "Positive"), (7, "Neutral")]
    assert sum(r.report == "sentiment" and r.row_no is None for r in rows) == 2
    assert sorted((r.row_no, r.label, r.value) for r in rows if r.report == "idf") == [
        (1, "canada", 3.0), (2, "halifax", 1.0), (3, "dalhousie university", 1.0), (4, "business", 2.0), (5, "ottawa", 0.0)
    ]
    assert sorted((r.row_no, r.value) for r in rows if r.report == "frequency") == [(1, 3.0), (2, 1.0), (3, 2.0)]
    assert [(r.row_no, r.label) for r in rows if r.report == "article"] == [(1, "Canada")]

    sentiment = _csv(f"{out}/sentiment")
    assert sentiment[0] == ["tweetNumber", "tweet", "positiveWords", "negativeWords", "polarity"]
    assert sentiment[1:4] == [
        ["1", "co fan https it love t x", "[love]", "", "Positive"],
        ["2", "Good day", "", "", "Neutral"],
        ["3", "CAT G in", "", "", "Neutral"],
    ]
    assert _csv(f"{out}/idf")[1] == ["7", "canada", "3", "2.0", "0.3"]
    assert _csv(f"{out}/frequency") == [
        ["articleNumber", "frequency", "totalWordsInArticle"], ["1", "3.0", "6.0"], ["2", "1.0", "8.0"], ["3", "2.0", "4.0"]
    ]
    assert _csv(f"{out}/article") == [["content", "description", "title"], ["Canada's Canadair jets", "", "Canada"]]


def test_lines_are_numbered_over_many_files_and_splits(spark, scratch):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    lines = [{"text": f"line {i}"} for i in range(3000)]
    spark.createDataFrame(lines).coalesce(1).write.json(f"{scratch}/a")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        (one,) = glob.glob(f"{scratch}/a/part-*")
        written = [json.loads(x)["text"] for x in open(one)]
        numbered = rd.read_raw_posts(spark, f"{scratch}/a").orderBy("tweet_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [(r.tweet_id, r.text) for r in numbered] == list(enumerate(written, 1))


def test_report_jobs_write_their_csv(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    jobs = {
        "sentiment": reports.sentiment_report_job, "idf": reports.idf_report_job,
        "frequency": reports.frequency_report_job, "article": reports.top_article_report_job,
    }
    for name, job in jobs.items():
        rows = job(spark, root, output=f"{scratch}/{name}").collect()
        header, *lines = _csv(f"{scratch}/{name}")
        assert header == reports.LAYOUTS[name][0] and len(lines) == len(rows) > 0
        shown = lambda v: "" if v is None else str(v)
        assert sorted(lines) == sorted([shown(r[c]) for c in header] for r in rows)
        if name != "sentiment":
            key = "term_id" if name == "idf" else "article_id"
            assert lines == [[shown(r[c]) for c in header] for r in sorted(rows, key=lambda r: r[key])]


def test_quarantine_jobs_write_their_table(spark, data_dir, scratch):
    for job in (analytics.tweet_quarantine_job, analytics.article_quarantine_job):
        found = job(spark, f"{data_dir}/sf0.001", output=f"{scratch}/{job.__name__}")
        assert rows_of(spark.read.parquet(f"{scratch}/{job.__name__}")) == rows_of(found) != []
