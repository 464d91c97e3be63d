"""Whole-warehouse builds: atomic publishing, backfills and reruns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lodgeflow import jobs
from lodgeflow import warehouse as wh
from lodgeflow.functions import file_month
from lodgeflow.plans import history as hist
from lodgeflow.plans import listing as lst
from lodgeflow.plans import marts as mt
from lodgeflow.plans.schemas import RAW_LISTING_COLUMNS, text_schema
from lodgeflow.sources.tables import read_table
from tests import worked_example as ex
from tests.compare import normalise
from tests.landing import listing_row, write_csv


def land_example(spark, root):
    landing, lookups = os.path.join(root, "landing"), os.path.join(root, "lookups")
    os.makedirs(landing)
    os.makedirs(lookups)
    raw = ex.raw_listing(spark).collect()
    for name in {r.source_file for r in raw}:
        write_csv(os.path.join(landing, name), [r.asDict() for r in raw if r.source_file == name])
    write_csv(os.path.join(lookups, "lga_codes.csv"), [r.asDict() for r in ex.lga_codes(spark).collect()],
              columns=("lga_code", "lga_name"))
    write_csv(os.path.join(lookups, "lga_suburbs.csv"), [r.asDict() for r in ex.lga_suburbs(spark).collect()],
              columns=("lga_name", "suburb_name"))
    return landing, lookups


def test_refresh_keeps_only_the_tables_that_it_publishes(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse = os.path.join(root, "warehouse")
    wh.refresh_warehouse(spark, *land_example(spark, root), warehouse)
    assert sorted(os.listdir(wh.current_build(spark, warehouse))) == ["gold", "history", "mart", "silver"]


def test_refresh_publishes_only_complete_builds(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, lookups = land_example(spark, root)
    warehouse = os.path.join(root, "warehouse")
    counts = {r.table_name: r.row_count for r in wh.refresh_warehouse(spark, landing, lookups, warehouse).collect()}
    assert counts["listing"] == 7 and counts["silver_fact_listing"] == 5
    assert counts["mart_listing_neighbourhood"] == 3
    published = wh.current_build(spark, warehouse)

    def broken(*args, **kwargs):
        raise RuntimeError("model failed")

    monkeypatch.setattr(mt, "mart_host_neighbourhood", broken)
    late = os.path.join(landing, "05_2021.csv")
    write_csv(late, [listing_row("77", "2021-05-10")])
    with pytest.raises(RuntimeError):
        wh.refresh_warehouse(spark, landing, lookups, warehouse)
    # Nothing published has changed, raw rows included, and the new file waits for the next run.
    assert wh.current_build(spark, warehouse) == published
    build = wh.published_build(spark, warehouse)
    assert wh.published_listing(spark, warehouse, build).count() == 7 and os.path.exists(late)
    monkeypatch.undo()
    again = {r.table_name: r.row_count for r in wh.refresh_warehouse(spark, landing, lookups, warehouse).collect()}
    assert again["listing"] == 8 and again["silver_fact_listing"] == 6
    rerun = {r.table_name: r.row_count for r in wh.refresh_warehouse(spark, landing, lookups, warehouse).collect()}
    assert rerun == again


def test_backfill_with_a_rerun_month_equals_one_shot(spark, sf0001):
    raw = read_table(spark, sf0001, "listing_scrapes")
    lookups = {"lga_codes": read_table(spark, sf0001, "lga_codes"),
               "lga_suburbs": read_table(spark, sf0001, "lga_suburbs")}
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = wh.backfill_months(spark, raw, lookups, state, "2020-09-01", "2020-12-01", rerun=("10_2020.csv",))
    in_range = raw.where(file_month("source_file").between(F.lit("2020-09-01").cast("date"),
                                                           F.lit("2020-12-01").cast("date")))
    want = hist.host_snapshot(lst.typed_listing(in_range, with_hashes=True))
    cols = [c for c in want.columns if c != "scd_id"]
    assert normalise(got.select(*cols).collect()) == normalise(want.select(*cols).collect())
    # The marts written after the last month equal the one-shot marts.
    last = max(int(d.split("=")[1]) for d in os.listdir(os.path.join(state, "mart_listing_neighbourhood"))
               if d.startswith("batch="))
    mart = spark.read.parquet(os.path.join(state, "mart_listing_neighbourhood", f"batch={last}"))
    t = lst.typed_listing(in_range, with_hashes=True)
    one_shot = mt.mart_listing_neighbourhood(mt.mart_rows_same_day(
        lst.silver_fact_listing(t), hist.property_versions(t), hist.host_versions(t)))
    assert normalise(mart.collect()) == normalise(one_shot.select(*mart.columns).collect())


def same_history(got, want):
    cols = [c for c in want.columns if c != "scd_id"]
    assert normalise(got.select(*cols).collect()) == normalise(want.select(*cols).collect())


def files_under(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_a_corrected_file_leaves_no_trace_of_its_old_rows(spark):
    names = ["05_2020.csv", "06_2020.csv", "07_2020.csv"]
    rows = [{**listing_row(str(i), f"2020-{m}-10", host_id=str(i % 5)), "source_file": n} for n, m in zip(names, ("05", "06", "07")) for i in range(20)]
    # A late row, and a host and a listing that only June shows.
    rows += [{**listing_row("3", "2020-05-20", host_id="3"), "source_file": names[1]}, {**listing_row("77", "2020-06-11", host_id="9"), "source_file": names[1]}]
    schema = text_schema([*RAW_LISTING_COLUMNS, "source_file"])
    raw = spark.createDataFrame([[r.get(c) for c in schema.fieldNames()] for r in rows], schema)
    tables = wh.ListingTables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for batch, name in enumerate([names[2], names[0], names[1]]):
        tables.deliver(batch, [name], raw)
    same_history(tables.host_history(), hist.host_snapshot(lst.typed_listing(raw, with_hashes=True)))
    corrected = raw.where("source_file = '06_2020.csv' AND listing_id < '15' AND scraped_date = '2020-06-10'")
    left = lst.typed_listing(raw.where("source_file != '06_2020.csv'").union(corrected), with_hashes=True)
    for batch in (3, 4, 4):
        tables.deliver(batch, [names[1]], corrected)
        same_history(tables.host_history(), hist.host_snapshot(left))
        same_history(tables.property_history(), hist.property_snapshot(left))
        assert normalise(tables.fact().collect()) == normalise(lst.silver_fact_listing(left).collect())
    # Earlier states stay readable, and a file that is withdrawn whole leaves nothing.
    same_history(tables.host_history(2), hist.host_snapshot(lst.typed_listing(raw, with_hashes=True)))
    tables.deliver(5, [names[1]], corrected.where("false"))
    same_history(tables.host_history(), hist.host_snapshot(left.where("source_file != '06_2020.csv'")))


def test_closing_departed_versions_rewrites_their_buckets_only(spark):
    rows = [{**listing_row(str(i), f"2020-{m}-10", host_id=str(i)), "source_file": f"{m}_2020.csv"} for m in ("05", "06", "08") for i in range(40) if i != 7 or m == "05"]
    schema = text_schema([*RAW_LISTING_COLUMNS, "source_file"])
    raw = spark.createDataFrame([[r.get(c) for c in schema.fieldNames()] for r in rows], schema)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = wh.ListingTables(spark, folder)
    tables.deliver(0, ["05_2020.csv", "06_2020.csv", "08_2020.csv"], raw)
    before, held = tables.host_history().collect(), files_under(folder)
    tables.close_departed(1)
    assert held.items() <= files_under(folder).items()
    assert len(set(tables.host.history.holders().values())) == 2 and list(tables.host.history.holders().values()).count(1) == 1
    after = {(r.host_id, r.valid_from): r for r in tables.host_history().collect()}
    for r in before:
        closed = r.host_id == 7
        assert after[r.host_id, r.valid_from].valid_to == (dt.date(2020, 6, 10) if closed else r.valid_to)
    assert len(after) == len(before)
    tables.close_departed(2)
    assert {(r.host_id, r.valid_from): r for r in tables.host_history().collect()} == after


def test_late_month_rebuild_equals_one_shot(spark, sf0001):
    got = jobs.late_month_rebuild(spark, sf0001)
    want = jobs.host_history(spark, sf0001)
    cols = [c for c in want.columns if c != "scd_id"]
    assert normalise(got.select(*cols).collect()) == normalise(want.select(*cols).collect())


def test_stored_rows_leave_out_hashes_that_labels_give(spark):
    names = ["Ann", "Unknown", "NaN", None]
    rows = [{**listing_row(str(i), "2020-05-10", host_id=str(i)), "host_name": n, "property_type": n, "source_file": "05_2020.csv"} for i, n in enumerate(names)]
    schema = text_schema([*RAW_LISTING_COLUMNS, "source_file"])
    raw = spark.createDataFrame([[r.get(c) for c in schema.fieldNames()] for r in rows], schema)
    tables = wh.ListingTables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    tables.deliver(0, ["05_2020.csv"], raw)
    for stored in (tables.typed.read(), tables.host.versions.read(), tables.host.history.read()):
        assert {r.host_id: r.host_hash is None for r in stored.collect()} == {0: True, 1: False, 2: False, 3: True}
    typed = lst.typed_listing(raw, with_hashes=True)
    hashes = {r.host_id: r.host_hash for r in typed.collect()}
    assert {r.host_id: r.host_hash for r in tables.host_history().collect()} == hashes
    assert {r.listing_id: r.property_id for r in tables.property_history().collect()} == hashes
