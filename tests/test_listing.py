"""Strict reading of listing lines, from a table and from files."""

import os

import pytest

from starlens.sources import listing

GOOD = {
    '{"business_id": "a", "name": "N\\u00e9", "city": null, "stars": 4.5}': ("a", "Né", None, 4.5),
    ' \t{"stars": 3, "business_id": "b", "hours": {"x": [1, 2]}} ': ("b", None, None, 3.0),
    "{}": (None, None, None, None),
}
BAD = [
    '{"business_id": 7}',
    '{"business_id": "a", "name": {"x": 1}}',
    '{"business_id": "a", "city": true}',
    "{'business_id': 'a'}",
    '{"business_id": "a"} and more',
    '{"business_id": "a"} {"business_id": "b"}',
    '{"business_id": "a"}, {"business_id": "b"}',
    '{"business_id": "a"}, null',
    '[{"business_id": "a"}, {"business_id": "b"}]',
    '{"business_id": "a", "stars": "4.5"}',
    '{"business_id": "a", }',
    '{"business_id": "a"',
    "null",
    "7",
    "﻿{}",
    "<html>",
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = list(enumerate([*GOOD, *BAD, "", " \t"]))
    return spark.createDataFrame(rows, "line_no long, line string").repartition(3)


def test_only_one_object_with_typed_fields_is_well_formed(lines):
    got = {r.line_no: r for r in listing.parse_listing_lines(lines).collect()}
    assert len(got) == len(GOOD) + len(BAD)
    for i, want in enumerate(GOOD.values()):
        assert tuple(got[i])[1:] == (*want, False)
    for i, line in enumerate(BAD, len(GOOD)):
        assert tuple(got[i])[1:] == (None, None, None, None, True), line
    assert sorted(r.line for r in listing.malformed_lines(lines).collect()) == sorted(BAD)


def test_files_read_as_the_table_does(spark, lines, scratch):
    path = os.path.join(scratch, "lines")
    lines.select("line").write.text(path)
    got = listing.read_listing_json(spark, path).collect()
    want = listing.parse_listing_lines(lines).drop("line_no").collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))
