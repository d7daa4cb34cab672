"""Review records from JSON lines: good ones become a table, damaged ones are set aside as they are."""

import datetime as dt
import json

from lexicluster.sources.records import REVIEW_SCHEMA, import_reviews

# Made-up records with text that JSON has to escape, and lines that are damaged on purpose.
TEXT = 'He said "no"\\ \n\ttwo lines 😀 \r end'
GOOD = [
    {"review_id": "r1", "user_id": "u", "business_id": "b", "stars": 5, "useful": 0, "funny": 1, "cool": 2, "text": TEXT,
     "date": "2012-03-04 05:06:07.123456"},
    {"text": "", "date": "2012-03-04T05:06:07Z", "review_id": "r2"},
    {"review_id": "r3", "date": "2012-03-04T05:06:07+02:00", "unknown": [1, 2]},
    {"review_id": "r3", "date": "2012-03-04T05:06:07+02:00", "unknown": [1, 2]},
    {},
]
DAMAGED = ['{"review_id": "x1", "text": "no brace"', '{"review_id": "x2", "stars": "five"}', "not json"]
BAD_DATE = '{"review_id":"x3","date":"yesterday"}'


def test_import_sets_damaged_lines_aside(spark, tmp_path):
    lines = [*map(json.dumps, GOOD), *DAMAGED, BAD_DATE, ""]
    (tmp_path / "export.json").write_text("\n".join(lines), encoding="utf-8")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        table = import_reviews(spark, str(tmp_path / "export.json"), str(tmp_path / "table"), str(tmp_path / "damaged"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert table.schema == REVIEW_SCHEMA
    rows = sorted(table.selectExpr("*", "unix_micros(date) as micros").collect(), key=lambda r: r.review_id or "")
    assert [r.review_id for r in rows] == [None, "r1", "r2", "r3", "r3"]
    moment = dt.datetime(2012, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc).timestamp() * 10**6
    assert [r.micros for r in rows] == [None, moment + 123456, moment, moment - 7200 * 10**6, moment - 7200 * 10**6]
    assert (rows[1].text, rows[1].cool, rows[2].text, rows[3].text) == (TEXT, 2, "", None)
    assert sorted(r.line for r in spark.read.parquet(str(tmp_path / "damaged")).collect()) == sorted([*DAMAGED, BAD_DATE])
