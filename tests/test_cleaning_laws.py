"""Laws of landing and cleaning over the small test tables."""

from __future__ import annotations

from ratescope.operators import cleaning
from ratescope.sources import read_filings


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_landing_the_landed_table_changes_nothing(spark, sf0001):
    landed = cleaning.land_filings(read_filings(spark, sf0001))
    assert _rows(cleaning.land_filings(landed)) == _rows(landed)


def test_cleaning_raw_or_landed_lines_gives_the_same_table(spark, sf0001):
    raw = read_filings(spark, sf0001)
    landed = cleaning.land_filings(raw)
    assert _rows(cleaning.clean_filings(raw)) == _rows(cleaning.clean_filings(landed, deduplicate=False))


def test_kept_and_dropped_lines_partition_the_distinct_lines(spark, sf0001):
    raw = read_filings(spark, sf0001)
    kept = cleaning.clean_filings(raw).select("row_id")
    dropped = cleaning.dropped_lines(raw).select("row_id")
    assert kept.join(dropped, "row_id").count() == 0
    assert kept.count() + dropped.count() == raw.select("row_id").distinct().count()
