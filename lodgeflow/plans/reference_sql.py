"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over the input tables registered as views
under their own names (listing_scrapes, lga_codes, lga_suburbs, census_g01,
census_g02).  The tests run them in DuckDB and compare with the Spark jobs;
they are written for clarity, not speed, and share common table expressions
built from the small helpers below.
"""

from __future__ import annotations

MISSING = "('', 'NaN', 'NA', 'N/A', 'null')"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) IN {MISSING})"


def _whole(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.0+)?') "
        f"THEN TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def _decimal(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


def _iso_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


def _day_first(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
    )


def _flag(c: str) -> str:
    return f"CASE WHEN {c} = 't' THEN TRUE WHEN {c} = 'f' THEN FALSE END"


def _title(c: str) -> str:
    return (
        f"coalesce(list_aggregate(list_transform(regexp_extract_all(lower({c}), "
        f"'[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), lambda p: upper(p[1]) || p[2:]), 'string_agg', ''), '')"
    )


def _label(c: str, default: str = "Unknown") -> str:
    return f"CASE WHEN {_missing(c)} THEN '{default}' ELSE {c} END"


def _title_label(c: str, default: str = "Unknown") -> str:
    return f"CASE WHEN {_missing(c)} THEN '{default}' ELSE {_title(c)} END"


SCORES = ("rating", "accuracy", "cleanliness", "checkin", "communication", "value")
FILLED = ("availability_30", "number_of_reviews") + tuple(f"review_scores_{s}" for s in SCORES)
MEASURES = ("price",) + FILLED

TYPED_CTE = f"""typed AS (
  SELECT
    {_whole('listing_id')} AS listing_id,
    {_whole('scrape_id')} AS scrape_id,
    {_iso_date('scraped_date')} AS scraped_date,
    {_whole('host_id')} AS host_id,
    {_label('host_name')} AS host_name,
    {_day_first('host_since')} AS host_since,
    {_flag('host_is_superhost')} AS host_is_superhost,
    {_title_label('host_neighbourhood')} AS host_neighbourhood,
    {_title_label('listing_neighbourhood')} AS listing_neighbourhood,
    {_label('property_type')} AS property_type,
    {_label('room_type')} AS room_type,
    {_decimal('accommodates')} AS accommodates,
    {_decimal('price')} AS price,
    {_flag('has_availability')} AS has_availability,
    {_whole('availability_30')} AS availability_30,
    {_whole('number_of_reviews')} AS number_of_reviews,
    {", ".join(f"{_decimal('review_scores_' + s)} AS review_scores_{s}" for s in SCORES)},
    source_file,
    landed_at,
    md5(host_name) AS host_hash,
    md5(property_type) AS property_id
  FROM listing_scrapes
)"""

MEDIANS_CTE = "medians AS (SELECT " + ", ".join(
    f"median(CAST({m} AS DOUBLE)) AS median_{m}" for m in MEASURES
) + " FROM typed)"

FACT_CTE = (
    "fact AS (SELECT t.listing_id, t.scrape_id, t.host_id, t.scraped_date, t.price, "
    + ", ".join(f"coalesce(CAST(t.{m} AS DOUBLE), m.median_{m}) AS {m}" for m in FILLED)
    + " FROM typed t, medians m WHERE t.price IS NOT NULL AND t.price <> 0)"
)

HOST_CTE = """host_versions AS (
  SELECT host_id, scraped_date, host_hash, host_name, host_since, host_is_superhost, host_neighbourhood
  FROM (
    SELECT *, row_number() OVER (PARTITION BY host_id, scraped_date ORDER BY
      host_name ASC NULLS FIRST, host_neighbourhood ASC NULLS FIRST, host_hash ASC NULLS FIRST,
      host_since ASC NULLS FIRST, host_is_superhost ASC NULLS FIRST) AS rn
    FROM typed WHERE host_id IS NOT NULL AND scraped_date IS NOT NULL
  ) WHERE rn = 1
),
host_snapshot AS (
  SELECT *,
    md5(concat_ws('|', coalesce(CAST(host_id AS VARCHAR), ''), CAST(scraped_date AS VARCHAR))) AS scd_id,
    scraped_date AS updated_at, scraped_date AS valid_from,
    lead(scraped_date) OVER (PARTITION BY host_id ORDER BY scraped_date) AS valid_to
  FROM host_versions
)"""

PROPERTY_CTE = """property_versions AS (
  SELECT listing_id, scraped_date, property_id, listing_neighbourhood, property_type, room_type,
         has_availability, accommodates
  FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id, scraped_date ORDER BY
      listing_neighbourhood ASC NULLS FIRST, property_type ASC NULLS FIRST, room_type ASC NULLS FIRST,
      property_id ASC NULLS FIRST, has_availability ASC NULLS FIRST, accommodates ASC NULLS FIRST) AS rn
    FROM typed WHERE scraped_date IS NOT NULL
  ) WHERE rn = 1
),
property_snapshot AS (
  SELECT *,
    md5(concat_ws('|', coalesce(CAST(listing_id AS VARCHAR), ''), CAST(scraped_date AS VARCHAR))) AS scd_id,
    scraped_date AS updated_at, scraped_date AS valid_from,
    lead(scraped_date) OVER (PARTITION BY listing_id ORDER BY scraped_date) AS valid_to
  FROM property_versions
)"""

FACT_COLUMNS = "f.listing_id, f.scrape_id, f.host_id, f.scraped_date, f.price, " + ", ".join(f"f.{m}" for m in FILLED)

PIT_CTE = f"""pit AS (
  SELECT {FACT_COLUMNS},
    p.listing_neighbourhood, p.property_type, p.room_type, p.accommodates, p.has_availability,
    h.host_name, h.host_is_superhost, h.host_neighbourhood,
    CAST(date_trunc('month', f.scraped_date) AS DATE) AS month
  FROM fact f
  LEFT JOIN property_snapshot p ON f.listing_id = p.listing_id AND p.valid_from <= f.scraped_date
    AND (p.valid_to IS NULL OR f.scraped_date < p.valid_to)
  LEFT JOIN host_snapshot h ON f.host_id = h.host_id AND h.valid_from <= f.scraped_date
    AND (h.valid_to IS NULL OR f.scraped_date < h.valid_to)
  WHERE f.scraped_date IS NOT NULL
)"""

LOOKUP_CTE = f"""codes AS (
  SELECT coalesce({_whole('lga_code')}, 0)::INTEGER AS lga_code, {_title_label('lga_name', 'unknown')} AS lga_name
  FROM lga_codes
),
suburbs AS (
  SELECT {_title_label('lga_name')} AS lga_name, {_title_label('suburb_name')} AS suburb_name FROM lga_suburbs
),
dim_suburb AS (
  SELECT s.suburb_name, s.lga_name, c.lga_code FROM suburbs s LEFT JOIN codes c ON s.lga_name = c.lga_name
)"""

G02 = (
    ("median_age_persons", "median_age_persons", "median"),
    ("median_mortgage_repay_monthly", "median_mortgage_repay_monthly", "median"),
    ("median_tot_prsnl_inc_weekly", "median_total_personal_income_weekly", "median"),
    ("median_rent_weekly", "median_rent_weekly", "median"),
    ("median_tot_fam_inc_weekly", "median_total_family_income_weekly", "median"),
    ("average_num_psns_per_bedroom", "average_number_of_persons_per_bedroom", "mean"),
    ("median_tot_hhd_inc_weekly", "median_total_household_income_weekly", "median"),
    ("average_household_size", "average_household_size", "mean"),
)

CENSUS_CTE = (
    "g02_parsed AS (SELECT lga_code_2016, "
    + ", ".join(f"{_decimal(r)} AS {r}" for r, _, _ in G02)
    + " FROM census_g02),\n"
    + "g02_fill AS (SELECT "
    + ", ".join(f"{'median' if how == 'median' else 'avg'}({r}) AS {r}" for r, _, how in G02)
    + " FROM g02_parsed),\n"
    + f"medians_census AS (SELECT CASE WHEN {_missing('p.lga_code_2016')} THEN 'unknown' ELSE p.lga_code_2016 END AS lga_code_2016, "
    + ", ".join(f"coalesce(p.{r}, f.{r}) AS {c}" for r, c, _ in G02)
    + " FROM g02_parsed p, g02_fill f),\n"
    + "counts_census AS (SELECT lga_code_2016, "
    + f"coalesce({_whole('tot_p_p')}, 0)::INTEGER AS total_persons_total, "
    + f"coalesce({_whole('age_20_24_yr_m')}, 0)::INTEGER AS age_20_to_24_male, "
    + f"coalesce({_whole('age_20_24_yr_f')}, 0)::INTEGER AS age_20_to_24_female FROM census_g01)"
)

HOST_MART_CTE = f"""host_area_rows AS (
  SELECT r.*, CASE WHEN r.host_neighbourhood IN ('Unknown', 'Overseas') THEN r.host_neighbourhood
                   ELSE d.lga_name END AS host_neighbourhood_lga
  FROM pit r LEFT JOIN dim_suburb d
    ON r.host_neighbourhood = d.suburb_name AND r.host_neighbourhood NOT IN ('Unknown', 'Overseas')
),
host_mart AS (
  SELECT host_neighbourhood_lga, strftime(month, '%m-%Y') AS month_year,
    count(DISTINCT host_id) AS number_of_distinct_hosts,
    CAST(sum(price * (30 - availability_30)) AS DOUBLE) AS estimated_revenue,
    CAST(sum(price * (30 - availability_30)) AS DOUBLE) / nullif(count(DISTINCT host_id), 0) AS estimated_revenue_per_host
  FROM host_area_rows GROUP BY host_neighbourhood_lga, month
),
area_revenue AS (
  SELECT c.lga_name, 'LGA' || CAST(c.lga_code AS VARCHAR) AS census_key,
    sum(m.estimated_revenue) AS total_lga_revenue, count(*) AS months
  FROM host_mart m JOIN codes c ON upper(m.host_neighbourhood_lga) = upper(c.lga_name)
  GROUP BY c.lga_name, c.lga_code
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


BASE = (TYPED_CTE, MEDIANS_CTE, FACT_CTE)
HISTORIES = BASE + (HOST_CTE, PROPERTY_CTE)
MART_BASE = HISTORIES + (PIT_CTE,)

TYPED_LISTING_SQL = _with(TYPED_CTE) + """SELECT listing_id, scrape_id, scraped_date, host_id, host_name, host_since,
  host_is_superhost, host_neighbourhood, listing_neighbourhood, property_type, room_type, accommodates, price,
  has_availability, availability_30, number_of_reviews, review_scores_rating, review_scores_accuracy,
  review_scores_cleanliness, review_scores_checkin, review_scores_communication, review_scores_value,
  source_file, landed_at FROM typed"""

LISTING_COLUMN_MEDIANS_SQL = _with(TYPED_CTE, MEDIANS_CTE) + "SELECT * FROM medians"

SILVER_FACT_LISTING_SQL = _with(*BASE) + "SELECT * FROM fact"

GOLD_FACT_LISTING_SQL = _with(*BASE) + "SELECT *, CAST(date_trunc('month', scraped_date) AS DATE) AS month FROM fact"

DISTINCT_LISTING_SCRAPES_SQL = "SELECT DISTINCT * FROM listing_scrapes"

LATE_SCRAPE_ROWS_SQL = _with(TYPED_CTE) + """, late AS (
  SELECT listing_id, scraped_date, CAST(date_trunc('month', scraped_date) AS DATE) AS scrape_month,
    CAST(try_strptime(regexp_extract(source_file, '^([0-9]{2})_([0-9]{4})\\.csv$', 2) || '-'
      || regexp_extract(source_file, '^([0-9]{2})_([0-9]{4})\\.csv$', 1) || '-01', '%Y-%m-%d') AS DATE) AS file_month,
    source_file
  FROM typed WHERE scraped_date IS NOT NULL
)
SELECT listing_id, scraped_date, scrape_month, file_month, source_file,
  CAST(date_diff('month', scrape_month, file_month) AS INTEGER) AS months_late
FROM late WHERE file_month IS NULL OR scrape_month <> file_month"""

TITLE_CASE_PLACE_NAMES_SQL = f"""SELECT raw_name, {_title('raw_name')} AS title_name FROM (
  SELECT lga_name AS raw_name FROM lga_codes UNION SELECT lga_name FROM lga_suburbs
  UNION SELECT suburb_name FROM lga_suburbs UNION SELECT host_neighbourhood FROM listing_scrapes
  UNION SELECT listing_neighbourhood FROM listing_scrapes
) WHERE raw_name IS NOT NULL"""

PARSE_HOST_SINCE_DATES_SQL = f"""SELECT raw_text, {_day_first('raw_text')} AS host_since
FROM (SELECT DISTINCT host_since AS raw_text FROM listing_scrapes WHERE host_since IS NOT NULL)"""

SILVER_LGA_CODE_SQL = _with(LOOKUP_CTE) + "SELECT * FROM codes"
SILVER_LGA_SUBURB_SQL = _with(LOOKUP_CTE) + "SELECT * FROM suburbs"
GOLD_DIM_SUBURB_SQL = _with(LOOKUP_CTE) + "SELECT * FROM dim_suburb"

CENSUS_FILL_VALUES_SQL = _with(CENSUS_CTE) + "SELECT " + ", ".join(
    r for r, _, how in G02 if how == "median"
) + ", average_num_psns_per_bedroom, average_household_size FROM g02_fill"

SILVER_CENSUS_MEDIANS_SQL = _with(CENSUS_CTE) + "SELECT * FROM medians_census"

LGA_CENSUS_PROFILE_SQL = _with(LOOKUP_CTE, CENSUS_CTE) + """SELECT c.lga_code, c.lga_name,
  'LGA' || CAST(c.lga_code AS VARCHAR) AS census_key,
  g1.total_persons_total, g1.age_20_to_24_male, g1.age_20_to_24_female,
  g2.median_age_persons, g2.median_mortgage_repay_monthly, g2.median_rent_weekly,
  g2.median_total_household_income_weekly
FROM codes c
LEFT JOIN counts_census g1 ON g1.lga_code_2016 = 'LGA' || CAST(c.lga_code AS VARCHAR)
LEFT JOIN medians_census g2 ON g2.lga_code_2016 = 'LGA' || CAST(c.lga_code AS VARCHAR)"""

CENSUS_LGA_COVERAGE_SQL = """WITH keys AS (
  SELECT 'LGA' || lga_code AS census_key FROM lga_codes
  UNION SELECT lga_code_2016 FROM census_g01 UNION SELECT lga_code_2016 FROM census_g02
)
SELECT k.census_key,
  (SELECT min(lga_name) FROM lga_codes c WHERE 'LGA' || c.lga_code = k.census_key) AS lga_name,
  EXISTS (SELECT 1 FROM lga_codes c WHERE 'LGA' || c.lga_code = k.census_key) AS in_lga_codes,
  EXISTS (SELECT 1 FROM census_g01 g WHERE g.lga_code_2016 = k.census_key) AS in_g01,
  EXISTS (SELECT 1 FROM census_g02 g WHERE g.lga_code_2016 = k.census_key) AS in_g02
FROM keys k WHERE k.census_key IS NOT NULL"""

SUBURB_LGA_CONFLICTS_SQL = _with(LOOKUP_CTE) + """SELECT suburb_name, count(*) AS row_count,
  count(DISTINCT lga_name) AS lga_count, list_sort(list_distinct(list(lga_name))) AS lga_names,
  count(*) - count(DISTINCT lga_name) AS repeated_pairs
FROM suburbs GROUP BY suburb_name HAVING count(*) > 1"""

NEIGHBOURHOOD_MAPPING_GAPS_SQL = _with(TYPED_CTE, LOOKUP_CTE) + """SELECT 'host_neighbourhood' AS kind,
  host_neighbourhood AS name, count(*) AS row_count
FROM typed WHERE host_neighbourhood NOT IN ('Unknown', 'Overseas')
  AND host_neighbourhood NOT IN (SELECT suburb_name FROM suburbs)
GROUP BY host_neighbourhood
UNION ALL
SELECT 'listing_neighbourhood', listing_neighbourhood, count(*)
FROM typed WHERE listing_neighbourhood <> 'Unknown'
  AND listing_neighbourhood NOT IN (SELECT lga_name FROM codes)
GROUP BY listing_neighbourhood"""

HOST_NEIGHBOURHOOD_LGA_SQL = _with(TYPED_CTE, LOOKUP_CTE) + """, names AS (SELECT DISTINCT host_neighbourhood FROM typed)
SELECT host_neighbourhood, host_neighbourhood AS host_neighbourhood_lga, 0 AS match_rows
FROM names WHERE host_neighbourhood IN ('Unknown', 'Overseas')
UNION ALL
SELECT n.host_neighbourhood, d.lga_name, count(d.suburb_name)
FROM names n LEFT JOIN dim_suburb d ON n.host_neighbourhood = d.suburb_name
WHERE n.host_neighbourhood NOT IN ('Unknown', 'Overseas')
GROUP BY n.host_neighbourhood, d.lga_name"""

HOST_SNAPSHOT_SQL = _with(TYPED_CTE, HOST_CTE) + """SELECT host_id, scraped_date, host_hash, host_name, host_since,
  host_is_superhost, host_neighbourhood, scd_id, updated_at, valid_from, valid_to FROM host_snapshot"""

PROPERTY_SNAPSHOT_SQL = _with(TYPED_CTE, PROPERTY_CTE) + """SELECT listing_id, scraped_date, property_id,
  listing_neighbourhood, property_type, room_type, has_availability, accommodates,
  scd_id, updated_at, valid_from, valid_to FROM property_snapshot"""

NEIGHBOURHOOD_SNAPSHOT_SQL = _with(TYPED_CTE) + """, per_day AS (
  SELECT listing_neighbourhood, scraped_date, count(DISTINCT listing_id) AS listing_count
  FROM typed WHERE scraped_date IS NOT NULL GROUP BY listing_neighbourhood, scraped_date
)
SELECT listing_neighbourhood, scraped_date, listing_count,
  md5(concat_ws('|', coalesce(CAST(listing_neighbourhood AS VARCHAR), ''), CAST(scraped_date AS VARCHAR))) AS scd_id,
  scraped_date AS updated_at, scraped_date AS valid_from,
  lead(scraped_date) OVER (PARTITION BY listing_neighbourhood ORDER BY scraped_date) AS valid_to
FROM per_day"""

SNAPSHOT_VALIDITY_GRACE_MONTH_SQL = _with(TYPED_CTE, HOST_CTE) + """SELECT host_id, valid_from,
  CAST(lead(valid_from) OVER (PARTITION BY host_id ORDER BY valid_from) + INTERVAL 1 MONTH AS DATE) AS valid_to
FROM host_snapshot"""

HOST_HISTORY_CURRENT_SQL = _with(TYPED_CTE, HOST_CTE) + """SELECT host_id, host_name, host_since, host_is_superhost,
  host_neighbourhood, valid_from AS current_since,
  (SELECT count(*) FROM host_snapshot h2 WHERE h2.host_id = h.host_id) AS version_count
FROM host_snapshot h WHERE valid_to IS NULL"""

PROPERTY_HISTORY_AS_OF_SQL = _with(TYPED_CTE, PROPERTY_CTE) + """SELECT listing_id, listing_neighbourhood,
  property_type, room_type, accommodates, has_availability, valid_from
FROM property_snapshot
WHERE valid_from <= DATE '2021-01-01' AND (valid_to IS NULL OR DATE '2021-01-01' < valid_to)"""

SUPERHOST_CHANGES_SQL = _with(TYPED_CTE, HOST_CTE) + """, known AS (
  SELECT host_id, valid_from, host_is_superhost,
    lag(host_is_superhost) OVER (PARTITION BY host_id ORDER BY valid_from) AS prev
  FROM host_snapshot WHERE host_is_superhost IS NOT NULL
)
SELECT host_id, valid_from AS changed_on, prev AS previous_flag, host_is_superhost AS new_flag
FROM known WHERE prev IS NOT NULL AND prev <> host_is_superhost"""

HOST_NEIGHBOURHOOD_MOVES_SQL = _with(TYPED_CTE, HOST_CTE) + """, seq AS (
  SELECT host_id, valid_from, host_neighbourhood,
    lag(host_neighbourhood) OVER (PARTITION BY host_id ORDER BY valid_from) AS prev,
    row_number() OVER (PARTITION BY host_id ORDER BY valid_from) AS rn
  FROM host_snapshot
)
SELECT host_id, valid_from AS moved_on, prev AS previous_neighbourhood, host_neighbourhood AS new_neighbourhood
FROM seq WHERE rn > 1 AND prev IS DISTINCT FROM host_neighbourhood"""

PROPERTY_ATTRIBUTE_CHANGES_SQL = _with(TYPED_CTE, PROPERTY_CTE) + """, seq AS (
  SELECT listing_id, valid_from, property_type, room_type, accommodates,
    lag(property_type) OVER w AS pt, lag(room_type) OVER w AS rt, lag(accommodates) OVER w AS ac,
    row_number() OVER w AS rn
  FROM property_snapshot WINDOW w AS (PARTITION BY listing_id ORDER BY valid_from)
)
SELECT listing_id, valid_from AS changed_on, pt AS previous_property_type, property_type AS new_property_type,
  rt AS previous_room_type, room_type AS new_room_type, ac AS previous_accommodates, accommodates AS new_accommodates
FROM seq WHERE rn > 1 AND (pt IS DISTINCT FROM property_type OR rt IS DISTINCT FROM room_type
  OR ac IS DISTINCT FROM accommodates)"""

POINT_IN_TIME_HOST_JOIN_SQL = _with(*HISTORIES) + f"""SELECT {FACT_COLUMNS}, h.host_name, h.host_is_superhost, h.host_neighbourhood
FROM fact f LEFT JOIN host_snapshot h ON f.host_id = h.host_id AND h.valid_from <= f.scraped_date
  AND (h.valid_to IS NULL OR f.scraped_date < h.valid_to)"""

POINT_IN_TIME_PROPERTY_JOIN_SQL = _with(*HISTORIES) + f"""SELECT {FACT_COLUMNS}, p.listing_neighbourhood,
  p.property_type, p.room_type, p.accommodates, p.has_availability
FROM fact f LEFT JOIN property_snapshot p ON f.listing_id = p.listing_id AND p.valid_from <= f.scraped_date
  AND (p.valid_to IS NULL OR f.scraped_date < p.valid_to)"""

LISTING_FACT_ENRICHED_SQL = _with(*HISTORIES, LOOKUP_CTE) + f"""SELECT {FACT_COLUMNS}, p.listing_neighbourhood,
  p.property_type, p.room_type, p.accommodates, p.has_availability,
  h.host_name, h.host_is_superhost, h.host_neighbourhood, c.lga_code,
  CAST(date_trunc('month', f.scraped_date) AS DATE) AS month
FROM fact f
LEFT JOIN property_snapshot p ON f.listing_id = p.listing_id AND p.valid_from <= f.scraped_date
  AND (p.valid_to IS NULL OR f.scraped_date < p.valid_to)
LEFT JOIN host_snapshot h ON f.host_id = h.host_id AND h.valid_from <= f.scraped_date
  AND (h.valid_to IS NULL OR f.scraped_date < h.valid_to)
LEFT JOIN codes c ON c.lga_name = p.listing_neighbourhood"""


def _kpis(keys: str, prices: tuple[str, str, str, str]) -> str:
    return f"""agg AS (
  SELECT {keys}, month, count(*) AS n_rows,
    count(*) FILTER (WHERE has_availability) AS n_active,
    min(price) FILTER (WHERE has_availability) AS {prices[0]},
    max(price) FILTER (WHERE has_availability) AS {prices[1]},
    median(price) FILTER (WHERE has_availability) AS {prices[2]},
    avg(price) FILTER (WHERE has_availability) AS {prices[3]},
    count(DISTINCT host_id) AS number_of_distinct_hosts,
    count(DISTINCT host_id) FILTER (WHERE host_is_superhost) AS n_super,
    avg(review_scores_rating) FILTER (WHERE has_availability) AS avg_review_score_rating,
    CAST(coalesce(sum(30 - availability_30) FILTER (WHERE has_availability), 0) AS DOUBLE) AS total_number_of_stays,
    coalesce(sum((30 - availability_30) * price) FILTER (WHERE has_availability), 0) AS revenue
  FROM pit GROUP BY {keys}, month
),
lagged AS (
  SELECT *, lag(n_active) OVER (PARTITION BY {keys} ORDER BY month) AS prev_active,
    lag(n_rows - n_active) OVER (PARTITION BY {keys} ORDER BY month) AS prev_inactive
  FROM agg
)
SELECT {keys}, strftime(month, '%m-%Y') AS month_year,
  100.0 * n_active / nullif(n_rows, 0) AS active_listing_rate,
  {prices[0]}, {prices[1]}, {prices[2]}, {prices[3]}, number_of_distinct_hosts,
  100.0 * n_super / nullif(number_of_distinct_hosts, 0) AS superhost_rate,
  avg_review_score_rating,
  100.0 * (n_active - prev_active) / nullif(prev_active, 0) AS percentage_change_active,
  100.0 * ((n_rows - n_active) - prev_inactive) / nullif(prev_inactive, 0) AS percentage_change_inactive,
  total_number_of_stays,
  revenue / nullif(n_active, 0) AS avg_estimated_revenue_per_active_listing
FROM lagged"""


MART_LISTING_NEIGHBOURHOOD_SQL = _with(*MART_BASE, _kpis(
    "listing_neighbourhood", ("min_price_active", "max_price_active", "median_price_active", "avg_price_active")
))

MART_PROPERTY_TYPE_SQL = _with(*MART_BASE, _kpis(
    "property_type, room_type, accommodates", ("min_price", "max_price", "median_price", "avg_price")
))

MART_HOST_NEIGHBOURHOOD_SQL = _with(*MART_BASE, LOOKUP_CTE, HOST_MART_CTE) + "SELECT * FROM host_mart"

LGA_REVENUE_TOTALS_SQL = _with(*MART_BASE, LOOKUP_CTE, HOST_MART_CTE) + """SELECT lga_name, census_key,
  CAST(total_lga_revenue AS DOUBLE) AS total_lga_revenue, months,
  CAST(row_number() OVER (ORDER BY total_lga_revenue DESC, lga_name ASC) AS INTEGER) AS revenue_rank
FROM area_revenue"""

LGA_EXTREMES_DEMOGRAPHICS_SQL = _with(*MART_BASE, LOOKUP_CTE, HOST_MART_CTE, CENSUS_CTE) + """, ranked AS (
  (SELECT lga_name, census_key, total_lga_revenue, 'top' AS perform_rank FROM area_revenue
   ORDER BY total_lga_revenue DESC, lga_name ASC LIMIT 3)
  UNION ALL
  (SELECT lga_name, census_key, total_lga_revenue, 'last' AS perform_rank FROM area_revenue
   ORDER BY total_lga_revenue ASC, lga_name ASC LIMIT 3)
)
SELECT r.lga_name, CAST(round_even(r.total_lga_revenue, 0) AS DOUBLE) AS total_lga_revenue, r.perform_rank,
  g2.median_mortgage_repay_monthly, g2.median_rent_weekly, g1.age_20_to_24_male, g1.age_20_to_24_female
FROM ranked r LEFT JOIN medians_census g2 ON g2.lga_code_2016 = r.census_key
LEFT JOIN counts_census g1 ON g1.lga_code_2016 = r.census_key"""

REVENUE_AGE_CORRELATION_SQL = _with(*MART_BASE, LOOKUP_CTE, HOST_MART_CTE, CENSUS_CTE) + """, pairs AS (
  SELECT CAST(round_even(a.total_lga_revenue, 0) AS DOUBLE) AS revenue, g2.median_age_persons AS age
  FROM area_revenue a JOIN medians_census g2 ON g2.lga_code_2016 = a.census_key
)
SELECT CASE WHEN count(*) < 2 OR var_pop(revenue) = 0 OR var_pop(age) = 0 THEN NULL
  ELSE corr(revenue, age) END AS correlation_coefficient
FROM pairs WHERE revenue IS NOT NULL AND age IS NOT NULL"""

BEST_PROPERTY_CONFIGURATIONS_SQL = MART_PROPERTY_TYPE_SQL.replace("WITH ", "WITH ", 1).rsplit("SELECT property_type, room_type, accommodates, strftime", 1)[0] + """, mart AS (
  SELECT property_type, room_type, accommodates, revenue / nullif(n_active, 0) AS rev_per_active,
    total_number_of_stays FROM lagged
)
SELECT property_type, room_type, accommodates,
  CAST(round(CAST(sum(rev_per_active) AS DECIMAL(38, 9)), 0) AS DOUBLE) AS total_estimated_revenue_active_listing_12m,
  CAST(round_even(sum(total_number_of_stays), 0) AS DOUBLE) AS total_num_of_stays_12m
FROM mart GROUP BY property_type, room_type, accommodates
ORDER BY total_estimated_revenue_active_listing_12m DESC NULLS LAST,
  property_type ASC NULLS FIRST, room_type ASC NULLS FIRST, accommodates ASC NULLS FIRST
LIMIT 5"""

MULTI_LISTING_HOSTS_SQL = _with(*HISTORIES, LOOKUP_CTE) + """, pairs AS (
  SELECT DISTINCT host_id, listing_id FROM fact WHERE host_id IS NOT NULL
),
listing_areas AS (
  SELECT DISTINCT p.listing_id, d.lga_name FROM property_snapshot p
  JOIN dim_suburb d ON upper(d.suburb_name) = upper(p.listing_neighbourhood)
)
SELECT pr.host_id, count(DISTINCT pr.listing_id) AS num_of_listing, count(DISTINCT la.lga_name) AS num_of_lgas
FROM pairs pr LEFT JOIN listing_areas la ON pr.listing_id = la.listing_id
GROUP BY pr.host_id HAVING count(DISTINCT pr.listing_id) > 1"""

REVENUE_VS_MORTGAGE_SQL = _with(*MART_BASE, LOOKUP_CTE, HOST_MART_CTE, CENSUS_CTE) + """, per_area AS (
  SELECT c.lga_name, 'LGA' || CAST(c.lga_code AS VARCHAR) AS census_key,
    avg(m.estimated_revenue_per_host) AS avg_monthly_revenue_per_host
  FROM host_mart m JOIN codes c ON upper(m.host_neighbourhood_lga) = upper(c.lga_name)
  GROUP BY c.lga_name, c.lga_code
)
SELECT a.lga_name, a.avg_monthly_revenue_per_host, g2.median_mortgage_repay_monthly,
  a.avg_monthly_revenue_per_host / nullif(g2.median_mortgage_repay_monthly, 0) AS revenue_to_mortgage_ratio
FROM per_area a LEFT JOIN medians_census g2 ON g2.lga_code_2016 = a.census_key"""

CITY_MONTH_SUMMARY_SQL = _with(*MART_BASE) + """SELECT month, count(*) AS rows, count(DISTINCT listing_id) AS listings,
  count(*) FILTER (WHERE has_availability) AS active_rows, count(DISTINCT host_id) AS hosts,
  CAST(coalesce(sum(30 - availability_30) FILTER (WHERE has_availability), 0) AS DOUBLE) AS total_stays,
  CAST(coalesce(sum((30 - availability_30) * price) FILTER (WHERE has_availability), 0) AS DOUBLE) AS active_revenue,
  median(price) FILTER (WHERE has_availability) AS median_price_active
FROM pit GROUP BY month"""

HOST_PORTFOLIO_BY_MONTH_SQL = _with(*MART_BASE) + """SELECT host_id, month, count(DISTINCT listing_id) AS listings,
  count(DISTINCT listing_neighbourhood) AS neighbourhoods,
  count(*) FILTER (WHERE has_availability) AS active_rows,
  CAST(sum(price * (30 - availability_30)) AS DOUBLE) AS estimated_revenue
FROM pit WHERE host_id IS NOT NULL GROUP BY host_id, month"""

LISTING_LIFECYCLE_SQL = _with(TYPED_CTE) + """, dated AS (
  SELECT listing_id, host_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month
  FROM typed WHERE scraped_date IS NOT NULL
)
SELECT listing_id, min(month) AS first_month, max(month) AS last_month,
  CAST(count(DISTINCT month) AS INTEGER) AS months_present,
  CAST(date_diff('month', min(month), max(month)) + 1 - count(DISTINCT month) AS INTEGER) AS months_skipped,
  count(*) AS rows, count(DISTINCT host_id) AS host_count
FROM dated GROUP BY listing_id"""

LISTING_PRICE_CHANGES_SQL = _with(*BASE) + """, monthly AS (
  SELECT listing_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month, avg(price) AS price
  FROM fact WHERE scraped_date IS NOT NULL GROUP BY 1, 2
),
seq AS (
  SELECT *, lag(month) OVER (PARTITION BY listing_id ORDER BY month) AS previous_month,
    lag(price) OVER (PARTITION BY listing_id ORDER BY month) AS previous_price
  FROM monthly
)
SELECT listing_id, month, price, previous_month, previous_price,
  100.0 * (price - previous_price) / nullif(previous_price, 0) AS pct_change
FROM seq"""

TOP_NEIGHBOURHOODS_BY_MONTH_SQL = _with(*MART_BASE) + """, rev AS (
  SELECT listing_neighbourhood, month,
    CAST(coalesce(sum((30 - availability_30) * price) FILTER (WHERE has_availability), 0) AS DOUBLE) AS active_revenue
  FROM pit GROUP BY listing_neighbourhood, month
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY active_revenue DESC,
    listing_neighbourhood ASC NULLS LAST) AS rank FROM rev
)
SELECT strftime(month, '%m-%Y') AS month_year, CAST(rank AS INTEGER) AS rank, listing_neighbourhood, active_revenue
FROM ranked WHERE rank <= 3"""

REVIEW_SCORES_BY_NEIGHBOURHOOD_SQL = _with(*MART_BASE) + """SELECT listing_neighbourhood,
  strftime(month, '%m-%Y') AS month_year, count(*) AS rows,
  avg(review_scores_rating) AS avg_rating, avg(review_scores_accuracy) AS avg_accuracy,
  avg(review_scores_cleanliness) AS avg_cleanliness, avg(review_scores_checkin) AS avg_checkin,
  avg(review_scores_communication) AS avg_communication, avg(review_scores_value) AS avg_value
FROM pit GROUP BY listing_neighbourhood, month"""

OCCUPANCY_RATE_BY_NEIGHBOURHOOD_SQL = _with(*MART_BASE) + """, agg AS (
  SELECT listing_neighbourhood, month, count(*) FILTER (WHERE has_availability) AS active_rows,
    CAST(coalesce(sum(30 - availability_30) FILTER (WHERE has_availability), 0) AS DOUBLE) AS booked_nights
  FROM pit GROUP BY listing_neighbourhood, month
)
SELECT listing_neighbourhood, strftime(month, '%m-%Y') AS month_year, active_rows, booked_nights,
  100.0 * booked_nights / nullif(30 * active_rows, 0) AS occupancy_rate
FROM agg"""

AUDIT_UNIQUE_KEY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column,
  (SELECT count(*) FROM {t} WHERE {k} IS NULL) AS null_count,
  (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS repeated_values,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1))
    AS rows_with_repeats"""
    for t, k in (
        ("listing_scrapes", "listing_id"), ("lga_codes", "lga_code"), ("lga_suburbs", "suburb_name"),
        ("census_g01", "lga_code_2016"), ("census_g02", "lga_code_2016"),
    )
)

LANDING_FILE_SUMMARY_SQL = f"""WITH rows AS (
  SELECT *, {_iso_date('scraped_date')} AS d,
    CAST(try_strptime(regexp_extract(source_file, '^([0-9]{{2}})_([0-9]{{4}})\\.csv$', 2) || '-'
      || regexp_extract(source_file, '^([0-9]{{2}})_([0-9]{{4}})\\.csv$', 1) || '-01', '%Y-%m-%d') AS DATE) AS fm
  FROM listing_scrapes
),
distinct_rows AS (
  SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM listing_scrapes) GROUP BY source_file
),
per_file AS (
  SELECT source_file, min(landed_at) AS landed_at, min(fm) AS file_month, count(*) AS row_count,
    count(DISTINCT listing_id) AS listing_count,
    count(*) FILTER (WHERE d IS NOT NULL AND CAST(date_trunc('month', d) AS DATE) IS DISTINCT FROM fm) AS off_month_rows,
    count(*) FILTER (WHERE d IS NULL) AS bad_date_rows,
    min(d) AS min_scraped_date, max(d) AS max_scraped_date
  FROM rows GROUP BY source_file
)
SELECT p.source_file, p.landed_at, p.file_month, p.row_count, d.distinct_rows,
  p.row_count - d.distinct_rows AS repeated_rows, p.listing_count, p.off_month_rows, p.bad_date_rows,
  p.min_scraped_date, p.max_scraped_date,
  CAST(row_number() OVER (ORDER BY p.landed_at, p.file_month, p.source_file) AS INTEGER) AS arrival_rank
FROM per_file p JOIN distinct_rows d ON p.source_file = d.source_file"""


def _broken_whole(c: str) -> str:
    return f"({_missing(c)} OR ({_whole(c)}) IS NULL)"


VALIDATE_LISTING_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, listing_id, scraped_date, source_file FROM listing_scrapes WHERE {cond}"
    for rule, cond in (
        ("listing_id", _broken_whole("listing_id")),
        ("scrape_id", _broken_whole("scrape_id")),
        ("host_id", _broken_whole("host_id")),
        ("scraped_date", f"({_missing('scraped_date')} OR ({_iso_date('scraped_date')}) IS NULL)"),
        ("price", f"(NOT {_missing('price')} AND ({_decimal('price')}) IS NULL)"),
    )
)

FANOUT_JOIN_SIZE_SQL = _with(*BASE) + """, prop AS (
  SELECT listing_id, count(*) AS n FROM (SELECT DISTINCT listing_id, scraped_date, property_id,
    listing_neighbourhood, property_type, room_type, has_availability, accommodates FROM typed)
  WHERE listing_id IS NOT NULL GROUP BY listing_id
),
host AS (
  SELECT host_id, count(*) AS n FROM (SELECT DISTINCT host_id, scraped_date, host_hash, host_name,
    host_since, host_is_superhost, host_neighbourhood FROM typed)
  WHERE host_id IS NOT NULL GROUP BY host_id
)
SELECT count(*) AS fact_rows, CAST(coalesce(sum(coalesce(p.n, 1) * coalesce(h.n, 1)), 0) AS BIGINT) AS joined_rows,
  CAST(max(coalesce(p.n, 1) * coalesce(h.n, 1)) AS BIGINT) AS max_fanout
FROM fact f LEFT JOIN prop p ON f.listing_id = p.listing_id LEFT JOIN host h ON f.host_id = h.host_id"""

_RAW_COLUMNS = (
    "listing_id", "scrape_id", "scraped_date", "host_id", "host_name", "host_since", "host_is_superhost",
    "host_neighbourhood", "listing_neighbourhood", "property_type", "room_type", "accommodates", "price",
    "has_availability", "availability_30", "number_of_reviews", "review_scores_rating", "review_scores_accuracy",
    "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication", "review_scores_value",
)

# Raw lines after a round trip through landed CSV files: text as written,
# except that an empty cell arrives as NULL.
RAW_LISTING_TEXT_SQL = (
    "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in _RAW_COLUMNS) + ", source_file FROM listing_scrapes"
)

SNAPSHOT_MERGE_MONTH_SQL = _with(TYPED_CTE) + """, dated AS (
  SELECT *, CAST(try_strptime(regexp_extract(source_file, '^([0-9]{2})_([0-9]{4})\\.csv$', 2) || '-'
      || regexp_extract(source_file, '^([0-9]{2})_([0-9]{4})\\.csv$', 1) || '-01', '%Y-%m-%d') AS DATE) AS fm
  FROM typed
),
pick AS (
  SELECT *, row_number() OVER (PARTITION BY host_id, scraped_date ORDER BY
      host_name ASC NULLS FIRST, host_neighbourhood ASC NULLS FIRST, host_hash ASC NULLS FIRST,
      host_since ASC NULLS FIRST, host_is_superhost ASC NULLS FIRST) AS rn
  FROM dated WHERE host_id IS NOT NULL AND scraped_date IS NOT NULL AND fm < DATE '2020-12-01'
),
earlier AS (SELECT * FROM pick WHERE rn = 1),
batch_pick AS (
  SELECT *, row_number() OVER (PARTITION BY host_id, scraped_date ORDER BY
      host_name ASC NULLS FIRST, host_neighbourhood ASC NULLS FIRST, host_hash ASC NULLS FIRST,
      host_since ASC NULLS FIRST, host_is_superhost ASC NULLS FIRST) AS rn
  FROM dated WHERE host_id IS NOT NULL AND scraped_date IS NOT NULL AND fm = DATE '2020-12-01'
),
latest AS (SELECT host_id, max(scraped_date) AS latest FROM earlier GROUP BY host_id),
added AS (
  SELECT b.* FROM batch_pick b LEFT JOIN latest l ON b.host_id = l.host_id
  WHERE b.rn = 1 AND (l.latest IS NULL OR b.scraped_date > l.latest)
),
merged AS (
  SELECT host_id, scraped_date, host_hash, host_name, host_since, host_is_superhost, host_neighbourhood FROM earlier
  UNION ALL
  SELECT host_id, scraped_date, host_hash, host_name, host_since, host_is_superhost, host_neighbourhood FROM added
)
SELECT *, md5(concat_ws('|', coalesce(CAST(host_id AS VARCHAR), ''), CAST(scraped_date AS VARCHAR))) AS scd_id,
  scraped_date AS updated_at, scraped_date AS valid_from,
  lead(scraped_date) OVER (PARTITION BY host_id ORDER BY scraped_date) AS valid_to
FROM merged"""

COMMERCIAL_HOST_SHARE_SQL = _with(*MART_BASE) + """, per_host AS (
  SELECT month, host_id, count(DISTINCT listing_id) AS n,
    CAST(coalesce(sum(price * (30 - availability_30)), 0) AS DOUBLE) AS revenue
  FROM pit WHERE host_id IS NOT NULL GROUP BY month, host_id
)
SELECT month, count(*) AS hosts, count(*) FILTER (WHERE n >= 2) AS multi_listing_hosts,
  count(*) FILTER (WHERE n >= 10) AS commercial_hosts, sum(revenue) AS total_revenue,
  100.0 * coalesce(sum(revenue) FILTER (WHERE n >= 2), 0) / nullif(sum(revenue), 0) AS multi_listing_revenue_share,
  100.0 * coalesce(sum(revenue) FILTER (WHERE n >= 10), 0) / nullif(sum(revenue), 0) AS commercial_revenue_share,
  100.0 * max(revenue) / nullif(sum(revenue), 0) AS largest_host_revenue_share
FROM per_host GROUP BY month"""

LISTING_CHURN_BY_MONTH_SQL = _with(TYPED_CTE) + """, present AS (
  SELECT DISTINCT listing_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month
  FROM typed WHERE scraped_date IS NOT NULL AND listing_id IS NOT NULL
),
seq AS (
  SELECT *, lag(month) OVER (PARTITION BY listing_id ORDER BY month) AS prev,
    lead(month) OVER (PARTITION BY listing_id ORDER BY month) AS nxt
  FROM present
),
arrivals AS (
  SELECT month, count(*) AS listings, count(*) FILTER (WHERE prev IS NULL) AS new_listings,
    count(*) FILTER (WHERE prev < month - INTERVAL 1 MONTH) AS returning_listings
  FROM seq GROUP BY month
),
departures AS (
  SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS departed_listings
  FROM seq WHERE nxt IS NULL OR nxt > month + INTERVAL 1 MONTH GROUP BY 1
)
SELECT a.month, a.listings, a.new_listings, a.returning_listings, coalesce(d.departed_listings, 0) AS departed_listings
FROM arrivals a LEFT JOIN departures d ON a.month = d.month"""

def _census_counts_sql() -> str:
    from lodgeflow.plans.schemas import CENSUS_G01_SEXES, CENSUS_G01_TOPICS

    cols = []
    for raw, clean in CENSUS_G01_TOPICS:
        for raw_sex, clean_sex in CENSUS_G01_SEXES:
            name = clean if clean.endswith("_total") and raw_sex == "_p" else clean + clean_sex
            cols.append(f"coalesce({_whole(raw + raw_sex)}, 0)::INTEGER AS {name}")
    key = f"CASE WHEN {_missing('lga_code_2016')} THEN 'Unknown' ELSE lga_code_2016 END AS lga_code_2016"
    return "SELECT " + key + ", " + ", ".join(cols) + " FROM census_g01"


SILVER_CENSUS_COUNTS_SQL = _census_counts_sql()

_NAN_FILLED = "nan_filled AS (SELECT " + ", ".join(
    f"CASE WHEN {_missing(c)} THEN 'NaN' ELSE {c} END AS {c}" for c in (
        "listing_id", "scraped_date", "host_id", "host_name", "host_since", "host_is_superhost",
        "host_neighbourhood", "listing_neighbourhood", "property_type", "room_type", "accommodates",
        "has_availability",
    )
) + " FROM listing_scrapes)"

HOST_SNAPSHOT_AS_WRITTEN_SQL = _with(_NAN_FILLED) + f""", rows AS (
  SELECT DISTINCT {_iso_date('scraped_date')} AS scraped_date, {_whole('host_id')} AS host_id,
    md5(host_name) AS host_hash, host_name, {_day_first('host_since')} AS host_since,
    {_flag('host_is_superhost')} AS host_is_superhost,
    CASE WHEN host_neighbourhood = 'NaN' THEN 'Unknown' ELSE {_title('host_neighbourhood')} END AS host_neighbourhood
  FROM nan_filled
)
SELECT *, md5(concat_ws('|', coalesce(host_hash, ''), CAST(scraped_date AS VARCHAR))) AS scd_id,
  scraped_date AS updated_at, scraped_date AS valid_from, CAST(NULL AS DATE) AS valid_to
FROM rows"""

PROPERTY_SNAPSHOT_AS_WRITTEN_SQL = _with(_NAN_FILLED) + f""", rows AS (
  SELECT DISTINCT md5(property_type) AS property_id, {_whole('listing_id')} AS listing_id,
    {_iso_date('scraped_date')} AS scraped_date,
    CASE WHEN listing_neighbourhood = 'NaN' THEN 'Unknown' ELSE {_title('listing_neighbourhood')} END
      AS listing_neighbourhood,
    property_type, room_type, {_flag('has_availability')} AS has_availability,
    CASE WHEN accommodates = 'NaN' THEN NULL ELSE {_decimal('accommodates')} END AS accommodates
  FROM nan_filled
)
SELECT *, md5(concat_ws('|', coalesce(property_id, ''), CAST(scraped_date AS VARCHAR))) AS scd_id,
  scraped_date AS updated_at, scraped_date AS valid_from, CAST(NULL AS DATE) AS valid_to
FROM rows"""

CLOSE_DEPARTED_HISTORY_SQL = f"""WITH host AS ({HOST_SNAPSHOT_SQL}), property AS ({PROPERTY_SNAPSHOT_SQL}),
versions AS (SELECT 'host' AS history, host_id AS entity_id, valid_from, valid_to FROM host
    UNION ALL SELECT 'property', listing_id, valid_from, valid_to FROM property)
SELECT history, entity_id, valid_from, coalesce(valid_to, (SELECT min(p.valid_from) FROM property p
    WHERE date_trunc('month', p.valid_from) > date_trunc('month', v.valid_from))) AS valid_to FROM versions v"""

# Query name -> reference SQL.  Jobs whose final table equals another job's
# (the streamed, backfilled and rebuilt histories, the streamed mart) share it.
HOST_REVENUE_CONCENTRATION_SQL = _with(*MART_BASE) + """, per_host AS (
  SELECT listing_neighbourhood, month, host_id, CAST(sum(price * (30 - availability_30)) AS DOUBLE) AS revenue
  FROM pit WHERE host_id IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY listing_neighbourhood, month ORDER BY revenue DESC) AS place,
    count(*) OVER (PARTITION BY listing_neighbourhood, month) AS n
  FROM per_host
)
SELECT listing_neighbourhood, month, count(*) AS hosts, sum(revenue) AS estimated_revenue,
  CAST(ceil(count(*) / 100) AS BIGINT) AS top_1pct_hosts,
  CASE WHEN sum(revenue) > 0 THEN 100 * sum(revenue) FILTER (WHERE place <= ceil(n / 100)) / sum(revenue) END AS top_1pct_share,
  CASE WHEN sum(revenue) > 0 THEN 100 * sum(revenue) FILTER (WHERE place <= 10) / sum(revenue) END AS top_10_share
FROM ranked GROUP BY listing_neighbourhood, month"""

MATCHED_LISTING_PRICE_INDEX_SQL = _with(*HISTORIES) + """, monthly AS (
  SELECT listing_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month, avg(price) AS price
  FROM fact WHERE scraped_date IS NOT NULL AND listing_id IS NOT NULL GROUP BY 1, 2
),
areas AS (
  SELECT listing_id, CAST(date_trunc('month', valid_from) AS DATE) AS month,
    arg_max(listing_neighbourhood, valid_from) AS listing_neighbourhood
  FROM property_snapshot GROUP BY 1, 2
),
relatives AS (
  SELECT a.listing_neighbourhood, m.month, count(*) AS matched_listings, exp(avg(ln(m.price / p.price))) AS price_relative
  FROM monthly m
  JOIN monthly p ON p.listing_id = m.listing_id AND p.month = m.month - INTERVAL 1 MONTH
  JOIN areas a ON a.listing_id = m.listing_id AND a.month = m.month
  WHERE m.price > 0 AND p.price > 0 GROUP BY 1, 2
)
SELECT *, 100 * product(price_relative) OVER (PARTITION BY listing_neighbourhood ORDER BY month) AS price_index
FROM relatives"""

SUPERHOST_PRICE_PREMIUM_SQL = _with(*MART_BASE) + """, sides AS (
  SELECT listing_neighbourhood, month, count(*) FILTER (WHERE host_is_superhost) AS superhost_rows,
    count(*) FILTER (WHERE host_is_superhost IS NOT TRUE) AS other_rows,
    median(price) FILTER (WHERE host_is_superhost) AS median_price_superhost,
    median(price) FILTER (WHERE host_is_superhost IS NOT TRUE) AS median_price_other
  FROM pit WHERE has_availability GROUP BY listing_neighbourhood, month
)
SELECT *, 100 * (median_price_superhost - median_price_other) / nullif(median_price_other, 0) AS premium_pct FROM sides"""

HOUSING_PRESSURE_BY_LGA_SQL = LGA_CENSUS_PROFILE_SQL.replace("SELECT c.lga_code, c.lga_name,", ", profile AS (SELECT c.lga_code, c.lga_name,", 1).replace(
    "WITH ", _with(*MART_BASE).rstrip() + ",\n", 1
) + """)
SELECT p.lga_code, p.lga_name, r.month, count(DISTINCT r.listing_id) AS entire_homes, p.total_persons_total AS residents,
  1000.0 * count(DISTINCT r.listing_id) / nullif(p.total_persons_total, 0) AS entire_homes_per_1000_residents,
  avg((30 - r.availability_30) * r.price) AS avg_monthly_revenue,
  p.median_rent_weekly * 52 / 12 AS monthly_rent,
  avg((30 - r.availability_30) * r.price) / nullif(p.median_rent_weekly * 52 / 12, 0) AS revenue_to_rent_ratio
FROM pit r JOIN profile p ON p.lga_name = r.listing_neighbourhood
WHERE r.has_availability AND r.room_type = 'Entire home/apt'
GROUP BY p.lga_code, p.lga_name, r.month, p.total_persons_total, p.median_rent_weekly"""

# Exact counts; the job's are estimates.
HOSTS_OVER_MONTH_SPANS_SQL = _with(*MART_BASE) + """, ends AS (
  SELECT DISTINCT listing_neighbourhood, month, span_months FROM pit, (VALUES (3), (6), (12)) spans(span_months)
)
SELECT e.listing_neighbourhood, e.month, e.span_months, count(DISTINCT r.host_id) AS hosts, count(DISTINCT r.listing_id) AS listings
FROM ends e JOIN pit r ON r.listing_neighbourhood IS NOT DISTINCT FROM e.listing_neighbourhood
  AND r.month <= e.month AND r.month > e.month - to_months(e.span_months)
GROUP BY e.listing_neighbourhood, e.month, e.span_months"""

REFERENCE_SQL = {
    "close_departed_history": CLOSE_DEPARTED_HISTORY_SQL,
    "typed_listing": TYPED_LISTING_SQL,
    "listing_column_medians": LISTING_COLUMN_MEDIANS_SQL,
    "silver_fact_listing": SILVER_FACT_LISTING_SQL,
    "gold_fact_listing": GOLD_FACT_LISTING_SQL,
    "distinct_listing_scrapes": DISTINCT_LISTING_SCRAPES_SQL,
    "late_scrape_rows": LATE_SCRAPE_ROWS_SQL,
    "title_case_place_names": TITLE_CASE_PLACE_NAMES_SQL,
    "parse_host_since_dates": PARSE_HOST_SINCE_DATES_SQL,
    "silver_lga_code": SILVER_LGA_CODE_SQL,
    "silver_lga_suburb": SILVER_LGA_SUBURB_SQL,
    "gold_dim_suburb": GOLD_DIM_SUBURB_SQL,
    "census_fill_values": CENSUS_FILL_VALUES_SQL,
    "silver_census_medians": SILVER_CENSUS_MEDIANS_SQL,
    "silver_census_counts": SILVER_CENSUS_COUNTS_SQL,
    "host_snapshot_as_written": HOST_SNAPSHOT_AS_WRITTEN_SQL,
    "property_snapshot_as_written": PROPERTY_SNAPSHOT_AS_WRITTEN_SQL,
    "lga_census_profile": LGA_CENSUS_PROFILE_SQL,
    "census_lga_coverage": CENSUS_LGA_COVERAGE_SQL,
    "suburb_lga_conflicts": SUBURB_LGA_CONFLICTS_SQL,
    "neighbourhood_mapping_gaps": NEIGHBOURHOOD_MAPPING_GAPS_SQL,
    "host_neighbourhood_lga": HOST_NEIGHBOURHOOD_LGA_SQL,
    "host_snapshot": HOST_SNAPSHOT_SQL,
    "property_snapshot": PROPERTY_SNAPSHOT_SQL,
    "neighbourhood_snapshot": NEIGHBOURHOOD_SNAPSHOT_SQL,
    "snapshot_merge_month": SNAPSHOT_MERGE_MONTH_SQL,
    "snapshot_validity_grace_month": SNAPSHOT_VALIDITY_GRACE_MONTH_SQL,
    "host_history_current": HOST_HISTORY_CURRENT_SQL,
    "property_history_as_of": PROPERTY_HISTORY_AS_OF_SQL,
    "superhost_changes": SUPERHOST_CHANGES_SQL,
    "host_neighbourhood_moves": HOST_NEIGHBOURHOOD_MOVES_SQL,
    "property_attribute_changes": PROPERTY_ATTRIBUTE_CHANGES_SQL,
    "late_month_rebuild": HOST_SNAPSHOT_SQL,
    "backfill_months": HOST_SNAPSHOT_SQL,
    "point_in_time_host_join": POINT_IN_TIME_HOST_JOIN_SQL,
    "point_in_time_property_join": POINT_IN_TIME_PROPERTY_JOIN_SQL,
    "listing_fact_enriched": LISTING_FACT_ENRICHED_SQL,
    "mart_listing_neighbourhood": MART_LISTING_NEIGHBOURHOOD_SQL,
    "mart_property_type": MART_PROPERTY_TYPE_SQL,
    "mart_host_neighbourhood": MART_HOST_NEIGHBOURHOOD_SQL,
    "lga_revenue_totals": LGA_REVENUE_TOTALS_SQL,
    "lga_extremes_demographics": LGA_EXTREMES_DEMOGRAPHICS_SQL,
    "revenue_age_correlation": REVENUE_AGE_CORRELATION_SQL,
    "best_property_configurations": BEST_PROPERTY_CONFIGURATIONS_SQL,
    "multi_listing_hosts": MULTI_LISTING_HOSTS_SQL,
    "revenue_vs_mortgage": REVENUE_VS_MORTGAGE_SQL,
    "city_month_summary": CITY_MONTH_SUMMARY_SQL,
    "host_portfolio_by_month": HOST_PORTFOLIO_BY_MONTH_SQL,
    "listing_lifecycle": LISTING_LIFECYCLE_SQL,
    "listing_price_changes": LISTING_PRICE_CHANGES_SQL,
    "top_neighbourhoods_by_month": TOP_NEIGHBOURHOODS_BY_MONTH_SQL,
    "review_scores_by_neighbourhood": REVIEW_SCORES_BY_NEIGHBOURHOOD_SQL,
    "occupancy_rate_by_neighbourhood": OCCUPANCY_RATE_BY_NEIGHBOURHOOD_SQL,
    "audit_unique_key": AUDIT_UNIQUE_KEY_SQL,
    "commercial_host_share": COMMERCIAL_HOST_SHARE_SQL,
    "listing_churn_by_month": LISTING_CHURN_BY_MONTH_SQL,
    "host_revenue_concentration": HOST_REVENUE_CONCENTRATION_SQL,
    "matched_listing_price_index": MATCHED_LISTING_PRICE_INDEX_SQL,
    "superhost_price_premium": SUPERHOST_PRICE_PREMIUM_SQL,
    "housing_pressure_by_lga": HOUSING_PRESSURE_BY_LGA_SQL,
    "landing_file_summary": LANDING_FILE_SUMMARY_SQL,
    "validate_listing_rows": VALIDATE_LISTING_ROWS_SQL,
    "fanout_join_size": FANOUT_JOIN_SIZE_SQL,
}
