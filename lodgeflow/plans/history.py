"""Host, property and neighbourhood histories and the views built on them.

Histories are keyed on the real ids (``host_id``, ``listing_id``); the MD5
hashes of the raw host name and property type are kept as attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import file_month, month_start
from lodgeflow.operators import history as scd

HOST_KEY = ("host_id",)
# Attribute order is also the tie-break order for conflicting rows on one date.
HOST_ATTRIBUTES = ("host_name", "host_neighbourhood", "host_hash", "host_since", "host_is_superhost")
HOST_COLUMNS = (
    "host_id", "scraped_date", "host_hash", "host_name", "host_since",
    "host_is_superhost", "host_neighbourhood",
) + scd.METADATA_COLUMNS

PROPERTY_KEY = ("listing_id",)
PROPERTY_ATTRIBUTES = (
    "listing_neighbourhood", "property_type", "room_type", "property_id",
    "has_availability", "accommodates",
)
PROPERTY_COLUMNS = (
    "listing_id", "scraped_date", "property_id", "listing_neighbourhood", "property_type",
    "room_type", "has_availability", "accommodates",
) + scd.METADATA_COLUMNS

NEIGHBOURHOOD_COLUMNS = ("listing_neighbourhood", "scraped_date", "listing_count") + scd.METADATA_COLUMNS


# The hashes that versions carry and the labels whose raw text they are of.
HASHED_LABELS = {"host_hash": "host_name", "property_id": "property_type"}


def without_known_hashes(rows: DataFrame) -> DataFrame:
    """Keep hashes only where the label says 'Unknown': elsewhere it is the raw text and gives the hash.

    Equal labels then have equal hashes, so the choice of versions is the same
    without them, and they make up much of what is shuffled and stored.
    """
    return rows.withColumns({
        h: F.when(F.col(label) == "Unknown", F.col(h)) for h, label in HASHED_LABELS.items() if h in rows.columns
    })


def with_known_hashes(rows: DataFrame) -> DataFrame:
    """Put back the hashes that ``without_known_hashes`` left out."""
    return rows.withColumns({
        h: F.when(F.col(label) == "Unknown", F.col(h)).otherwise(F.md5(label)) for h, label in HASHED_LABELS.items() if h in rows.columns
    })


def host_rows(typed: DataFrame, *more: str) -> DataFrame:
    """Typed rows that can carry a host version: a host id and a scrape date; without known hashes."""
    return without_known_hashes(typed).where(F.col("host_id").isNotNull() & F.col("scraped_date").isNotNull()).select(
        "host_id", "scraped_date", *HOST_ATTRIBUTES, *more
    )


def property_rows(typed: DataFrame, *more: str) -> DataFrame:
    """Typed rows that can carry a property version: a scrape date; without known hashes."""
    return without_known_hashes(typed).where(F.col("scraped_date").isNotNull()).select(
        "listing_id", "scraped_date", *PROPERTY_ATTRIBUTES, *more
    )


def host_versions(typed: DataFrame) -> DataFrame:
    """One host row per host and scrape date (the versions, without validity)."""
    return with_known_hashes(scd.one_version_per_instant(host_rows(typed), HOST_KEY, "scraped_date", HOST_ATTRIBUTES))


def property_versions(typed: DataFrame) -> DataFrame:
    """One property row per listing and scrape date (the versions, without validity)."""
    return with_known_hashes(
        scd.one_version_per_instant(property_rows(typed), PROPERTY_KEY, "scraped_date", PROPERTY_ATTRIBUTES)
    )


def host_snapshot(typed: DataFrame) -> DataFrame:
    """One host version per host and scrape date, valid until the host's next date.

    ``typed`` must be typed with hashes.  Conflicting rows on one date keep
    the least by name, neighbourhood, hash, host-since and superhost flag.
    """
    hist = scd.build_history(host_rows(typed), HOST_KEY, "scraped_date", HOST_ATTRIBUTES)
    return with_known_hashes(hist).select(*HOST_COLUMNS)


def property_snapshot(typed: DataFrame) -> DataFrame:
    """One property version per listing and scrape date, valid until its next date."""
    hist = scd.build_history(property_rows(typed), PROPERTY_KEY, "scraped_date", PROPERTY_ATTRIBUTES)
    return with_known_hashes(hist).select(*PROPERTY_COLUMNS)


def neighbourhood_snapshot(typed: DataFrame) -> DataFrame:
    """One version per cleaned listing neighbourhood and scrape date on which it
    appears, with its number of distinct listings that day."""
    per_day = (
        typed.where(F.col("scraped_date").isNotNull())
        .groupBy("listing_neighbourhood", "scraped_date")
        .agg(F.countDistinct("listing_id").alias("listing_count"))
    )
    hist = scd.with_validity(per_day, ("listing_neighbourhood",), "scraped_date")
    return hist.select(*NEIGHBOURHOOD_COLUMNS)


def departed_versions(history: DataFrame, key: str, scrapes: DataFrame) -> DataFrame:
    """Open versions of keys that the newest month's scrapes no longer show, with the first scrape without them.

    ``scrapes`` has the ``first_scrape`` of each ``month``.  Returns the key,
    ``valid_from`` and ``gone_on``.
    """
    # As many rows as there are months.
    gone = scrapes.withColumn("gone_on", F.lead("first_scrape").over(Window.orderBy("month"))).where(F.col("gone_on").isNotNull())
    still_open = history.where(F.col("valid_to").isNull()).withColumn("month", month_start("valid_from"))
    return still_open.join(gone, "month").select(key, "valid_from", "gone_on")


def snapshot_merge_month(typed: DataFrame, month: str = "2020-12-01") -> DataFrame:
    """Merge one month's file into the history of all earlier files by the
    timestamp rule: new hosts inserted, strictly newer dates added, dates on or
    before a host's latest version ignored (so a late row is lost)."""
    m = F.lit(month).cast("date")
    fm = file_month("source_file")
    earlier = host_snapshot(typed.where(fm < m))
    batch = host_versions(typed.where(fm == m))
    return scd.merge_timestamp(earlier, batch, HOST_KEY, "scraped_date").select(*HOST_COLUMNS)


def validity_with_grace(history: DataFrame, key=HOST_KEY, grace_months: int = 1) -> DataFrame:
    """End each version ``grace_months`` calendar months after the next one starts."""
    versions = history.select(*key, F.col("valid_from").alias("version_start"))
    out = scd.with_validity(versions, key, "version_start", grace_months)
    return out.select(*key, "valid_from", "valid_to")


def host_history_current(history: DataFrame) -> DataFrame:
    """Each host's open version with its number of versions."""
    cur = scd.current_versions(history, HOST_KEY)
    return cur.select(
        "host_id", "host_name", "host_since", "host_is_superhost", "host_neighbourhood",
        F.col("valid_from").alias("current_since"), "version_count",
    )


def property_history_as_of(history: DataFrame, as_of_date: str = "2021-01-01") -> DataFrame:
    """Each listing's property version valid on the given date."""
    return scd.as_of(history, as_of_date).select(
        "listing_id", "listing_neighbourhood", "property_type", "room_type",
        "accommodates", "has_availability", "valid_from",
    )


def superhost_changes(history: DataFrame) -> DataFrame:
    """Changes of superhost status between consecutive versions with a known flag."""
    known = history.where(F.col("host_is_superhost").isNotNull())
    ch = scd.consecutive_changes(known, HOST_KEY, "valid_from", ("host_is_superhost",))
    return ch.select(
        "host_id", F.col("valid_from").alias("changed_on"),
        F.col("previous_host_is_superhost").alias("previous_flag"),
        F.col("new_host_is_superhost").alias("new_flag"),
    )


def host_neighbourhood_moves(history: DataFrame) -> DataFrame:
    """Changes of a host's stated neighbourhood between consecutive versions."""
    ch = scd.consecutive_changes(history, HOST_KEY, "valid_from", ("host_neighbourhood",))
    return ch.select(
        "host_id", F.col("valid_from").alias("moved_on"),
        F.col("previous_host_neighbourhood").alias("previous_neighbourhood"),
        F.col("new_host_neighbourhood").alias("new_neighbourhood"),
    )


def property_attribute_changes(history: DataFrame) -> DataFrame:
    """Changes of property type, room type or capacity between consecutive versions."""
    ch = scd.consecutive_changes(
        history, PROPERTY_KEY, "valid_from", ("property_type", "room_type", "accommodates")
    )
    return ch.withColumnRenamed("valid_from", "changed_on")
