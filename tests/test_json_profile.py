"""Fields, types and counts of JSON texts."""

from __future__ import annotations

from ledgerline.operators import json_profile


def test_fields_are_counted_once_a_row(spark, monkeypatch):
    monkeypatch.setattr(json_profile, "HELD_COUNTS", 3)
    texts = ['{"a": [1, 2, "x"]}', '{"a": [1, 2, "x"]}', '{"a": null, "A": true, "a": 1.5e3}', '{"x/y~*": {"": []}}',
             None, "", "{", "NaN", "[1] 2", " 7 ", '"\\ud800"', '{"\\ud800": 1}', "9" * 5000, "01", '"tab\there"']
    table = spark.createDataFrame([(t, 1) for t in texts], "props string, row_count int").repartition(3)
    found = {(r.path, r.json_type): r.row_count for r in json_profile.json_profile(table, "props").collect()}
    assert found == {
        ("", "object"): 5, ("/a", "array"): 2, ("/a/*", "number"): 2, ("/a/*", "string"): 2, ("/a", "null"): 1,
        ("/a", "number"): 1, ("/A", "boolean"): 1, ("/x~1y~0~2", "object"): 1, ("/x~1y~0~2/", "array"): 1,
        ("/\\ud800", "number"): 1, ("", "number"): 2, ("", "string"): 1, (None, "missing"): 1, (None, "broken"): 6}
    assert json_profile.json_profile(table.limit(0), "props").count() == 0


def test_counts_at_the_top_cover_every_row(spark, odd):
    events = spark.read.parquet(f"{odd}/events.parquet")
    tops = [r.row_count for r in json_profile.json_profile(events, "props").collect() if not r.path]
    assert sum(tops) == events.count()
