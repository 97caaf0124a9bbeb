"""The typed listing against its raw lines."""

from starlens.operators.quality import reconcile_listing

TABLE = "business_id string, name string, city string, stars double, state string"
LINES = "line_no long, business_id string, name string, city string, stars double, malformed boolean"


def test_each_entry_of_one_source_only_is_listed_once(spark):
    table = [
        ("same", "A", None, None, "x"), ("same", "A", None, None, "y"),
        ("moved", "B", "Old", 4.0, "x"), ("gone", "C", "c", 1.0, "x"), ("gone", "C", "c", 1.0, "x"), ("space", "D ", "c", 1.0, "x"),
    ]
    lines = [
        (1, "same", "A", None, None, False), (2, "moved", "B", "New", 4.0, False), (3, "new", "E", "c", None, False),
        (4, None, None, None, None, True), (5, None, "no id", "c", 2.0, False), (6, "space", "D", "c", 1.0, False),
    ]
    found = reconcile_listing(spark.createDataFrame(table, TABLE), spark.createDataFrame(lines, LINES))
    assert {tuple(r) for r in found.collect()} == {
        ("moved", "B", "Old", 4.0, "table", 1, True),
        ("moved", "B", "New", 4.0, "lines", 1, True),
        ("gone", "C", "c", 1.0, "table", 2, False),
        ("new", "E", "c", None, "lines", 1, False),
        ("space", "D ", "c", 1.0, "table", 1, True),
        ("space", "D", "c", 1.0, "lines", 1, True),
    }
