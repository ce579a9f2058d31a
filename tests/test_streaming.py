"""Streaming and incremental loads equal the batch clean table, across restarts and reloads."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ratescope.operators.cleaning import clean_filings
from ratescope.operators.rates import rate_by_group
from ratescope.sources.tables import FILINGS_SCHEMA
from ratescope.streaming import filings as streams


def made_up_filings(spark):
    """Made-up filing lines over two landing years, with re-landed copies and dropped lines."""
    rows = []
    for i in range(60):
        year = 2020 + (i % 2)
        landed = dt.datetime(year, 1 + i % 12, 1 + i % 27, 12, 0, 0)
        state = [" tx", "CA ", "Texas", "ny", None][i % 5]
        approvals, denials = (str(i % 7), "0") if i % 9 else ("", "N/A")
        fy = None if i % 13 == 0 else f"{year - 1}.0" if i % 4 == 0 else str(year - 1)
        rows.append((i, fy, f" emp {i % 5}\t", "1234", "54 - Tech", "City", state, "02139",
                     approvals, "0", "0", denials, approvals, denials, "0.999999", "0.000001", landed))
    rows += [rows[3], rows[10], rows[10]]  # copies land again with identical values
    return spark.createDataFrame(rows, FILINGS_SCHEMA)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_clean_stream_survives_a_restart(spark, tmp_path):
    raw = made_up_filings(spark)
    landing, table, ck = (str(tmp_path / p) for p in ("landing", "table", "ck"))
    for year in (2021, 2020):  # the older year lands last
        raw.where(F.year("ingested_at") == year).coalesce(1).write.mode("append").parquet(landing)
        streams.run_clean_stream(spark, landing, table, ck, max_files_per_trigger=1)
    got = spark.read.parquet(table).select(*streams.STREAM_CLEAN_COLUMNS)
    want = clean_filings(raw).select(*streams.STREAM_CLEAN_COLUMNS)
    assert sorted_rows(got) == sorted_rows(want)
    # A third run with nothing new changes nothing.
    streams.run_clean_stream(spark, landing, table, ck, max_files_per_trigger=1)
    assert spark.read.parquet(table).count() == want.count()


def test_state_totals_stream_counts_each_line_once(spark, tmp_path):
    raw = made_up_filings(spark)
    landing, table, ck = (str(tmp_path / p) for p in ("landing", "table", "ck"))
    for year in (2021, 2020, 2021):  # the older year lands late, then the newer one lands again
        raw.where(F.year("ingested_at") == year).coalesce(1).write.mode("append").parquet(landing)
        streams.run_state_rates_stream(spark, landing, table, ck, max_files_per_trigger=1)
    got = streams.read_state_rates(spark, table)
    want = rate_by_group(clean_filings(raw), ["state"])
    assert sorted_rows(got) == sorted_rows(want)


def test_streams_go_on_after_a_batch_without_valid_lines(spark, tmp_path):
    raw = made_up_filings(spark)
    landing = str(tmp_path / "landing")
    batches = (raw.where("state = 'Texas'"), raw.where("state <> 'Texas' OR state IS NULL"))  # a state's name is not its code
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(landing)
        for run, name in ((streams.run_clean_stream, "clean"), (streams.run_state_rates_stream, "rates")):
            run(spark, landing, str(tmp_path / name), str(tmp_path / f"{name}-ck"), max_files_per_trigger=1)
    assert sorted_rows(spark.read.parquet(str(tmp_path / "clean")).select("row_id")) == sorted_rows(clean_filings(raw).select("row_id"))
    assert sorted_rows(streams.read_state_rates(spark, str(tmp_path / "rates"))) == sorted_rows(rate_by_group(clean_filings(raw), ["state"]))


def test_landing_volumes_close_finished_months(spark, tmp_path):
    raw = made_up_filings(spark)
    landing, table, ck = (str(tmp_path / p) for p in ("landing", "table", "ck"))
    for year in (2020, 2021):
        raw.where(F.year("ingested_at") == year).coalesce(1).write.mode("append").parquet(landing)
        streams.run_landing_volume_stream(spark, landing, table, ck, max_files_per_trigger=1)
    got = {r.month: r.petitions for r in spark.read.parquet(table).collect()}
    clean = clean_filings(raw).withColumn("month", F.date_trunc("month", "ingested_at"))
    want = {r.month: r.petitions for r in clean.groupBy("month").agg(F.sum("total_petitions").alias("petitions")).collect()}
    assert got and all(want[m] == v for m, v in got.items())
    assert max(got) < max(want)  # the newest months stay open
