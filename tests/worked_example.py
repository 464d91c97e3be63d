"""A seven-row listing extract across a year boundary, with its lookups.

Rows: listing, scrape date, host, name, superhost, host neighbourhood,
listing neighbourhood, price, available, free nights, rating.  Names and
places are made up for the test.
"""

from __future__ import annotations

from lodgeflow.plans.schemas import RAW_LISTING_COLUMNS

ROWS = [
    ("1", "2020-12-10", "10", "Sam", "t", "BONDI", "WAVERLEY", "100", "t", "10", "90"),
    ("2", "2020-12-10", "10", "Sam", "t", "BONDI", "KU-RING-GAI", "200", "t", "20", "NaN"),
    ("3", "2020-12-10", "20", "Sam", "f", "NaN", "WAVERLEY", "300", "f", "0", "80"),
    ("1", "2021-01-10", "10", "Sam", "f", "BONDI", "WAVERLEY", "120", "t", "NaN", "100"),
    ("3", "2021-01-10", "20", "Sam", "f", "NaN", "WAVERLEY", "280", "t", "25", "70"),
    ("4", "2021-01-10", "30", "NaN", "f", "OVERSEAS", "WAVERLEY", "0", "t", "30", "60"),
    ("5", "2021-01-10", "40", "Kim", "f", "Nowhere", "KU-RING-GAI", "NaN", "t", "28", "50"),
]


def raw_listing(spark):
    records = []
    for lid, date, host, name, sup, hn, ln, price, avail, a30, rating in ROWS:
        month = date[5:7] + "_" + date[:4] + ".csv"
        rec = {
            "listing_id": lid, "scrape_id": date.replace("-", "") + "000000", "scraped_date": date,
            "host_id": host, "host_name": name, "host_since": "23/09/2009", "host_is_superhost": sup,
            "host_neighbourhood": hn, "listing_neighbourhood": ln, "property_type": "Apartment",
            "room_type": "Private room", "accommodates": "2", "price": price, "has_availability": avail,
            "availability_30": a30, "number_of_reviews": "42", "review_scores_rating": rating,
            "review_scores_accuracy": "9.0", "review_scores_cleanliness": "9.0",
            "review_scores_checkin": "9.0", "review_scores_communication": "9.0",
            "review_scores_value": "9.0", "source_file": month,
        }
        records.append(tuple(rec[c] for c in RAW_LISTING_COLUMNS + ("source_file",)))
    schema = ", ".join(f"{c} string" for c in RAW_LISTING_COLUMNS + ("source_file",))
    return spark.createDataFrame(records, schema)


def lga_codes(spark):
    return spark.createDataFrame([("10001", "WAVERLEY"), ("10002", "KU-RING-GAI")], "lga_code string, lga_name string")


def lga_suburbs(spark):
    return spark.createDataFrame([("WAVERLEY", "BONDI")], "lga_name string, suburb_name string")
