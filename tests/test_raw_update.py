"""Updating the raw tables from dump files."""

from __future__ import annotations

from shoplens import jobs

# Made-up dump files: a good one, one with a date that does not exist, and a good one after it.
FILES = {
    "a.sql": ["INSERT INTO products VALUES", "(1,'2021-01-04 08:00:00','First name'),",
              "(1,'2021-01-05 08:00:00','Second name'),", "(99,'2021-02-28 08:00:00','New');"],
    "b.sql": ["INSERT INTO products VALUES", "(2,'2021-02-28 08:00:00','Never loaded'),",
              "(98,'2021-02-30 08:00:00',NULL);"],
    "c.sql": ["INSERT INTO products VALUES", "(97,'2021-03-01 08:00:00','Never loaded');"],
}


def test_every_row_has_one_key(spark, sf001):
    rows = jobs.dump_upsert(spark, sf001)
    assert rows.count() == rows.select("table_name", "record_id").distinct().count()
    assert rows.where("file_name IS NOT NULL").count() > 0
