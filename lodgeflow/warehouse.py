"""Warehouse builds: full refresh, and tables kept current as months are
delivered, late or corrected.

Every table is written as Parquet and read back before the next step uses
it, which cuts the lineage and lets a failed step be retried from its inputs.
"""

from __future__ import annotations

import functools
import json
import os
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions import file_month, month_start
from lodgeflow.operators.keyed_history import KeyedHistory
from lodgeflow.plans import history as hist
from lodgeflow.plans import listing as lst
from lodgeflow.plans import lookups as lk
from lodgeflow.plans import marts as mt
from lodgeflow.plans.schemas import RAW_LISTING_COLUMNS, text_schema
from lodgeflow.sources.filesystem import _fs, list_files
from lodgeflow.sources.landed_files import (
    LOOKUP_FILES,
    archive_files,
    load_lookup_files,
    month_files,
    read_bronze_listing,
    write_listing_files,
)
from lodgeflow.sources.parts import PartedTable

BRONZE_LISTING_TABLE = "listing"
PUBLISHED_DIR = "published"


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run steps that don't need each other's tables at the same time, so that small ones share the cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]:
            step.result()


def publish_build(spark: SparkSession, warehouse_dir: str, build: dict) -> None:
    """Make a completed build the current one.

    Its description is written aside and then renamed to the next number, so
    readers see the old build or the new one, never a part.
    """
    folder = os.path.join(warehouse_dir, PUBLISHED_DIR)
    number = max(_published(spark, folder), default=0) + 1
    aside, fs = _fs(spark, os.path.join(folder, f"_{build['id']}"))
    out = fs.create(aside, True)
    out.write(bytearray(json.dumps(build).encode("utf-8")))
    out.close()
    if not fs.rename(aside, _fs(spark, os.path.join(folder, f"{number:08d}.json"))[0]):
        raise OSError(f"could not publish build {build['id']}")


def _published(spark: SparkSession, folder: str) -> list[int]:
    path, fs = _fs(spark, folder)
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return [int(name.removesuffix(".json")) for name in names if name.endswith(".json") and not name.startswith(("_", "."))]


def published_build(spark: SparkSession, warehouse_dir: str) -> dict | None:
    """The current build: its ``id`` and the load that holds each listing file and lookup table."""
    folder = os.path.join(warehouse_dir, PUBLISHED_DIR)
    numbers = _published(spark, folder)
    if not numbers:
        return None
    text = spark.read.option("wholetext", True).text(os.path.join(folder, f"{max(numbers):08d}.json"))
    return json.loads(text.first()[0])


def current_build(spark: SparkSession, warehouse_dir: str) -> str | None:
    """Folder of the published build, or None before the first publish."""
    build = published_build(spark, warehouse_dir)
    return build and os.path.join(warehouse_dir, "builds", build["id"])


def published_listing(spark: SparkSession, warehouse_dir: str, build: dict) -> DataFrame:
    """The raw listing rows of a build: each file's from the load that brought it last."""
    files_by_load: dict[str, list[str]] = {}
    for name, load in build["listing"].items():
        files_by_load.setdefault(load, []).append(name)
    rows = read_bronze_listing(spark, os.path.join(warehouse_dir, "bronze", "none"))
    for load, names in sorted(files_by_load.items()):
        loaded = read_bronze_listing(spark, os.path.join(warehouse_dir, "bronze", load, BRONZE_LISTING_TABLE))
        rows = rows.union(loaded.where(F.col("source_file").isin(names)))
    return rows


def build_models(
    spark: SparkSession, raw_listing: DataFrame, raw_codes: DataFrame, raw_suburbs: DataFrame,
    raw_g01: DataFrame, raw_g02: DataFrame, out_dir: str,
) -> list[tuple[str, str, DataFrame]]:
    """Build silver, history, gold and marts from raw tables into ``out_dir``.

    Tables that only later steps read are removed once the marts are written.
    Returns (layer, table name, table) for every other table written.
    """
    built = []
    steps = os.path.join(out_dir, f"steps-{uuid.uuid4().hex}")

    def put(layer: str, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        table = _write(df, os.path.join(out_dir, layer, name), partition_by)
        built.append((layer, name, table))
        return table

    typed = _write(lst.typed_listing(raw_listing, with_hashes=True), os.path.join(steps, "typed_listing"))
    fact = put("silver", "silver_fact_listing", lst.silver_fact_listing(typed))
    codes = put("silver", "silver_lga_code", lk.silver_lga_code(raw_codes))
    suburbs = put("silver", "silver_lga_suburb", lk.silver_lga_suburb(raw_suburbs))
    put("silver", "silver_census_counts", lk.silver_census_counts(raw_g01))
    put("silver", "silver_census_medians", lk.silver_census_medians(raw_g02))
    host = put("history", "host_snapshot", hist.host_snapshot(typed))
    prop = put("history", "property_snapshot", hist.property_snapshot(typed))
    put("history", "neighbourhood_snapshot", hist.neighbourhood_snapshot(typed))
    put("gold", "gold_fact_listing", lst.gold_fact_listing(fact).hint("rebalance", "month"), partition_by="month")
    dim = put("gold", "gold_dim_suburb", lk.gold_dim_suburb(suburbs, codes))
    used = fact.select("listing_id", "host_id", "scraped_date", *mt.KPI_MEASURES)
    rows = _write(mt.mart_rows_same_day(used, prop, host), os.path.join(steps, "mart_rows"))
    put("mart", "mart_listing_neighbourhood", mt.mart_listing_neighbourhood(rows))
    put("mart", "mart_property_type", mt.mart_property_type(rows))
    put("mart", "mart_host_neighbourhood", mt.mart_host_neighbourhood(rows, dim))
    path, fs = _fs(spark, steps)
    fs.delete(path, True)
    return built


def refresh_warehouse(spark: SparkSession, landing_dir: str, lookup_dir: str, warehouse_dir: str) -> DataFrame:
    """Load every landed file and lookup, build all models into a new build
    folder and publish it only when every model succeeded.

    New files are loaded beside those of earlier builds, so a failure leaves
    every published table as it was, raw ones included, and the files where
    they landed.  With no new files a rerun rebuilds the same tables.  Returns
    one row per table with its layer and row count.
    """
    build_id = uuid.uuid4().hex
    before = published_build(spark, warehouse_dir) or {"listing": {}, "lookups": {}}
    load_dir = os.path.join(warehouse_dir, "bronze", build_id)
    files = month_files(list_files(spark, landing_dir, "*.csv"), None, None)
    write_listing_files(spark, files, os.path.join(load_dir, BRONZE_LISTING_TABLE))
    load_lookup_files(spark, lookup_dir, load_dir)
    landed = {f.name for f in list_files(spark, lookup_dir, "*.csv")}
    build = {
        "id": build_id,
        "listing": before["listing"] | {f.name: build_id for f in files},
        "lookups": {
            table: build_id if f"{stem}.csv" in landed else before["lookups"].get(table, build_id)
            for stem, table, _ in LOOKUP_FILES
        },
    }
    listing = published_listing(spark, warehouse_dir, build)
    lookups = {
        table: spark.read.schema(text_schema(columns)).parquet(os.path.join(warehouse_dir, "bronze", build["lookups"][table], table))
        for _, table, columns in LOOKUP_FILES
    }
    built = build_models(
        spark, listing, lookups["nsw_lga_code"], lookups["nsw_lga_suburb"],
        lookups["census_g01_nsw_lga"], lookups["census_g02_nsw_lga"],
        os.path.join(warehouse_dir, "builds", build_id),
    )
    publish_build(spark, warehouse_dir, build)
    archive_files(spark, files, landing_dir)
    bronze = [("bronze", BRONZE_LISTING_TABLE, listing), *(("bronze", name, table) for name, table in lookups.items())]
    counts = [(layer, name, table.count()) for layer, name, table in bronze + built]
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")


def file_order(raw: DataFrame, by: str = "landed_at") -> list[str]:
    """Names of the landed files in landing order (ties by file month).

    Only one row per file reaches the driver.
    """
    per_file = raw.groupBy("source_file").agg(
        F.min(by).alias("__at"), F.first(file_month("source_file")).alias("__month")
    )
    return [r["source_file"] for r in per_file.orderBy("__at", "__month", "source_file").collect()]


class ListingTables:
    """Typed listing rows and the host and property histories under ``folder``, kept current file by file.

    A delivery types its own files only.  Delivering a file again replaces its
    rows everywhere: versions that only the old ones gave are gone.  Batches
    are numbered upwards; running one again gives the same tables.
    """

    def __init__(self, spark: SparkSession, folder: str, with_property: bool = True):
        self.spark = spark
        raw = spark.createDataFrame([], text_schema([*RAW_LISTING_COLUMNS, "source_file"]))
        schema = lst.typed_listing(raw, with_hashes=True).schema
        self.typed = PartedTable(spark, os.path.join(folder, "typed"), schema, "source_file")
        self.host = KeyedHistory(spark, os.path.join(folder, "host"), schema, hist.HOST_KEY, "scraped_date", hist.HOST_ATTRIBUTES)
        self.property = with_property and KeyedHistory(
            spark, os.path.join(folder, "property"), schema, hist.PROPERTY_KEY, "scraped_date", hist.PROPERTY_ATTRIBUTES
        )

    def deliver(self, batch: int, files: Sequence[str], raw: DataFrame) -> None:
        """Take in the raw rows of ``files`` in place of what these held before."""
        mine = F.col("source_file").isin(list(files))
        self.typed.write(batch, hist.without_known_hashes(lst.typed_listing(raw.where(mine), with_hashes=True)), files)
        typed = self.typed.read(batch).where(mine)
        steps = [lambda: self.host.deliver(batch, files, hist.host_rows(typed, "source_file"))]
        if self.property:
            steps.append(lambda: self.property.deliver(batch, files, hist.property_rows(typed, "source_file")))
        _side_by_side(self.spark, *steps)

    def host_history(self, batch: int | None = None) -> DataFrame:
        return hist.with_known_hashes(self.host.read(batch)).select(*hist.HOST_COLUMNS)

    def property_history(self, batch: int | None = None) -> DataFrame:
        return hist.with_known_hashes(self.property.read(batch)).select(*hist.PROPERTY_COLUMNS)

    def fact(self, batch: int | None = None) -> DataFrame:
        return lst.silver_fact_listing(self.typed.read(batch))

    def mart_rows(self, batch: int | None = None, with_host: bool = True) -> DataFrame:
        """The fact with the attributes of its own dates; the histories hold a version for each of them."""
        host = self.host_history(batch) if with_host else None
        return mt.mart_rows_same_day(self.fact(batch), self.property_history(batch), host)

    def close_departed(self, batch: int) -> None:
        """End the open versions of hosts and listings that the newest month's scrapes no longer show.

        They end with the first scrape in a later month than their own.  Only
        the buckets that hold such versions are written again.
        """
        month = month_start("valid_from").alias("month")
        scrapes = self.property.read(batch - 1).groupBy(month).agg(F.min("valid_from").alias("first_scrape"))
        for history, key in ((self.host, "host_id"), (self.property, "listing_id")):
            departed = hist.departed_versions(history.read(batch - 1), key, scrapes)
            history.update(batch, departed, [key, "valid_from"], {"valid_to": F.col("gone_on")})


def late_month_rebuild(spark: SparkSession, raw: DataFrame, state_dir: str) -> DataFrame:
    """Host history after applying the files in landing order (the October
    file lands after November's); late rows take their proper place."""
    tables = ListingTables(spark, state_dir, with_property=False)
    for batch, name in enumerate(file_order(raw)):
        tables.deliver(batch, [name], raw)
    return tables.host_history()


def backfill_months(
    spark: SparkSession,
    raw: DataFrame,
    lookups: dict[str, DataFrame],
    state_dir: str,
    first: str = "2020-05-01",
    last: str = "2021-04-01",
    rerun: tuple[str, ...] = (),
) -> DataFrame:
    """Build the warehouse month by month, oldest first by the month each file
    names, updating history, fact and marts after each month.

    ``rerun`` names files applied a second time right after their first
    application; a rerun month changes nothing.  Returns the host history
    after the last month.
    """
    in_range = raw.where(file_month("source_file").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    schedule = [name for name in _files_by_month(in_range) for _ in range(1 + (name in rerun))]
    dim = lk.gold_dim_suburb(lk.silver_lga_suburb(lookups["lga_suburbs"]), lk.silver_lga_code(lookups["lga_codes"]))
    tables = ListingTables(spark, state_dir)
    for batch, name in enumerate(schedule):
        tables.deliver(batch, [name], in_range)
        rows = _write(tables.mart_rows(batch), os.path.join(state_dir, "mart_rows", f"batch={batch}"))
        marts = {
            "mart_listing_neighbourhood": mt.mart_listing_neighbourhood(rows),
            "mart_property_type": mt.mart_property_type(rows),
            "mart_host_neighbourhood": mt.mart_host_neighbourhood(rows, dim),
        }
        _side_by_side(spark, *[
            functools.partial(_write, mart, os.path.join(state_dir, name, f"batch={batch}")) for name, mart in marts.items()
        ])
    return tables.host_history()


def _files_by_month(raw: DataFrame) -> list[str]:
    per_file = raw.groupBy("source_file").agg(F.first(file_month("source_file")).alias("__month"))
    return [r["source_file"] for r in per_file.orderBy("__month", "source_file").collect()]
