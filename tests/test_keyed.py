"""Keyed tables against a dictionary, through merges, deletions, compaction and a merge that died."""

from __future__ import annotations

import random

from conftest import rows_of
from test_tables import _responses

from lexiscan.plans import tables as tb
from lexiscan.sources.keyed import LatestRows


def test_latest_rows_follow_a_dictionary(spark, scratch):
    rng = random.Random(4)
    table, expected = LatestRows(spark, f"{scratch}/t", "id"), {}
    assert table.read() is None
    for turn in range(6):
        rows = {rng.randint(0, 30): rng.choice(["a", "b", None]) for _ in range(8)}
        table.put(spark.createDataFrame(list(rows.items()), "id int, value string"))
        expected |= rows
        gone = [rng.randint(0, 40) for _ in range(3)]
        table.delete(spark.createDataFrame([(i,) for i in gone * 2], "id int"))
        expected = {i: v for i, v in expected.items() if i not in gone}
        if turn == 3:
            table.compact()
            assert len(table.table.steps()) == 1
        found = [tuple(r) for r in table.read().collect()]
        assert len(found) == len(expected) and dict(found) == expected


def test_unfinished_change_is_ignored_and_written_over(spark, scratch):
    table = LatestRows(spark, f"{scratch}/t", "id")
    one, two = (spark.createDataFrame([(i, "x")], "id int, value string") for i in (1, 2))
    table.put(one)
    two.write.parquet(f"{scratch}/t/change-000000001/rows")  # no marker: its job died
    assert rows_of(table.read()) == [(1, "x")]
    table.put(two)
    assert rows_of(table.read()) == [(1, "x"), (2, "x")]


def test_catalog_merges_write_only_what_is_new(spark, scratch):
    first = _responses(spark, [(i, i, [(f"u{i}", "t"), ("shared", f"v{i}")]) for i in range(20)])
    second = _responses(spark, [(30, 30, [("shared", "last"), ("new", "t")])])
    path = f"{scratch}/c"
    for batch in (first, second, first, second):
        merged = rows_of(tb.merge_catalog(spark, path, batch))
    table = tb.article_catalog(spark, path)
    assert [spark.read.parquet(f"{folder}/catalog").count() for _, folder in table.steps()] == [21, 2]
    assert {r[0]: (r[1], r[8]) for r in merged}["shared"] == ("last", 21)
    table.compact()
    assert rows_of(table.read("catalog").select(*tb.CATALOG_COLUMNS)) == merged
    assert rows_of(tb.merge_catalog(spark, path, first.union(second))) == merged
    assert len(table.steps()) == 1
