"""Small landed CSV files written by the tests themselves."""

from __future__ import annotations

import csv
import os

from lodgeflow.plans.schemas import RAW_LISTING_COLUMNS


def listing_row(listing_id: str, date: str, host_id: str = "7", price: str = "100", **extra) -> dict:
    row = {c: "" for c in RAW_LISTING_COLUMNS}
    row.update(
        listing_id=listing_id, scrape_id=date.replace("-", "") + "000000", scraped_date=date, host_id=host_id,
        host_name="Ann", host_since="1/2/2015", host_is_superhost="f", host_neighbourhood="BONDI",
        listing_neighbourhood="WAVERLEY", property_type="Entire apartment", room_type="Entire home/apt",
        accommodates="2", price=price, has_availability="t", availability_30="10", number_of_reviews="3",
    )
    row.update(extra)
    return row


def write_csv(path: str, rows: list[dict], columns=RAW_LISTING_COLUMNS, mtime: float | None = None) -> None:
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.DictWriter(f, fieldnames=list(columns), extrasaction="ignore")
        w.writeheader()
        for r in rows:
            w.writerow(r)
    if mtime is not None:
        os.utime(path, (mtime, mtime))
