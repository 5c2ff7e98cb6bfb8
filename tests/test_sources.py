"""Readers for word-list files and JSON-lines inputs, on files the tests write."""

from __future__ import annotations

import glob
import json

from lexiscan.operators import lexicon as lx
from lexiscan.operators import terms as tm
from lexiscan.sources import readers as rd
from lexiscan.sources.sinks import write_csv_report


def test_word_list_lines_are_verbatim_with_line_numbers(spark, scratch):
    path = f"{scratch}/positive-words.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("good\ngreat \n\ngood\na+\nGood\n")
    rows = [(r["line_no"], r["word"]) for r in rd.read_word_list(spark, path).orderBy("line_no").collect()]
    assert rows == [(1, "good"), (2, "great "), (3, ""), (4, "good"), (5, "a+"), (6, "Good")]
    neg = f"{scratch}/negative-words.txt"
    with open(neg, "w", encoding="utf-8") as f:
        f.write("bad\r\ngood")
    lexicon = lx.lexicon_load(rd.read_word_list(spark, path), rd.read_word_list(spark, neg))
    flags = {r["word"]: (r["is_pos"], r["is_neg"]) for r in lexicon.collect()}
    assert flags["good"] == (True, True) and flags["bad"] == (False, True) and flags[""] == (True, False)


def test_news_json_lines_with_failed_and_empty_responses(spark, scratch):
    # News responses made up for the test.
    lines = [
        {"response_id": 1, "fetched_at": "2026-03-01T00:00:00Z", "query": "q", "status": "ok", "total_results": 2,
         "articles": [{"content": "Canada's Canadair jets", "description": None, "title": "Canada", "url": "u1"},
                      None]},
        {"response_id": 2, "fetched_at": "2026-03-01T01:00:00Z", "query": "q", "status": "ok", "articles": []},
        {"response_id": 3, "fetched_at": "2026-03-01T02:00:00Z", "query": "q", "status": "error"},
    ]
    path = f"{scratch}/news.jsonl"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(x) for x in lines) + "\n")
    responses = rd.read_news_json(spark, path)
    terms = spark.createDataFrame([(1, "Canada", None)], "term_id bigint, term string, added_at timestamp")
    row = tm.idf_report(responses, terms).first()
    assert (row["totalDocuments"], row["documentFrequency"], row["frequencyPerTotalDocuments"]) == (2, 1, 2.0)


def test_posts_json_lines_ignore_other_fields(spark, scratch):
    # Posts made up for the test.
    path = f"{scratch}/posts.jsonl"
    with open(path, "w", encoding="utf-8") as f:
        f.write(json.dumps({"tweet_id": 7, "text": "good day", "extra": {"x": 1}}) + "\n")
        f.write(json.dumps({"tweet_id": 8, "text": None}) + "\n")
    rows = {r["tweet_id"]: r["text"] for r in rd.read_posts_json(spark, path).collect()}
    assert rows == {7: "good day", 8: None}


def test_missing_inputs_are_named(scratch):
    import pytest

    with pytest.raises(FileNotFoundError, match="tweets"):
        rd.require_inputs({"tweets": f"{scratch}/nothing.parquet"})


def test_csv_report_is_one_sorted_file_with_exact_texts(spark, scratch):
    rows = [(3, " padded  text "), (1, "a,b"), (2, None)]
    write_csv_report(spark.createDataFrame(rows, "n int, text string").repartition(3), f"{scratch}/csv", ["text", "n"], ["n"])
    (part,) = glob.glob(f"{scratch}/csv/part-*")
    with open(part) as f:
        assert f.read() == 'text,n\n"a,b",1\n,2\n padded  text ,3\n'
