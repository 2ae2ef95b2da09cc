"""DuckDB reference SQL for the audits. The two approximate audits have no SQL; their error bounds are tested."""

from tripflow.functions.sql import (
    APRIL_START,
    MARCH_START,
    as_decimal,
    month,
    union_all_sql,
)
from tripflow.plans.sql import (
    DROPOFF,
    FEED_NAMES,
    ID,
    KEPT,
    KEY,
    METERED,
    PICKUP,
    SILVER,
    YELLOW_DAILY_INCREMENTAL,
    YELLOW_DAILY_REPLACE,
    filter_by_arrival,
    current,
    with_labels,
    latest,
    silver,
    trip_id,
)


def _rejects_sql(feed: str) -> str:
    return f"(SELECT * FROM {with_labels(feed, latest(feed))} WHERE NOT ({KEPT[feed]}))"


METERED_REJECTS = union_all_sql(
    [
        f"""SELECT '{feed}' AS feed, {trip_id(feed)} AS trip_id, row_quality_flag, vendorid,
            {PICKUP[feed]} AS pickup_datetime, {DROPOFF[feed]} AS dropoff_datetime, passenger_count, trip_distance,
            fare_amount, mta_tax, improvement_surcharge, total_amount, source_file, ingestion_at
        FROM {_rejects_sql(feed)}"""
        for feed in METERED
    ]
)

FHV_REJECTS = f"SELECT {trip_id('fhv')} AS fhv_trip_id, * EXCLUDE (source_file) FROM {_rejects_sql('fhv')}"

FHVHV_REJECTS = f"SELECT * FROM {_rejects_sql('fhvhv')}"

_LABEL_COLUMNS = dict.fromkeys(
    METERED, ("data_completeness_flag", "row_quality_flag")
) | {
    "fhv": ("row_quality", "location_flag", "dispatch_type_flag"),
    "fhvhv": ("dispatch_routing_flag", "row_quality_flag"),
}

LABEL_COUNTS = union_all_sql(
    [
        f"""SELECT '{feed}' AS feed, '{column}' AS label_column, {column} AS label, count(*) AS trips,
            count(*) FILTER ({KEPT[feed]}) AS kept_trips, count(*) / sum(count(*)) OVER () AS share
        FROM {with_labels(feed, latest(feed))}
        GROUP BY {column}"""
        for feed, columns in _LABEL_COLUMNS.items()
        for column in columns
    ]
)

WITHDRAWN_TRIPS = union_all_sql(
    [
        f"""WITH files AS (SELECT source_file, max(ingestion_at) AS replaced_at FROM {feed}_trips GROUP BY ALL)
        SELECT '{feed}' AS feed, {trip_id(feed)} AS trip_id, {PICKUP[feed]} AS pickup_datetime, source_file,
            ingestion_at, replaced_at
        FROM {with_labels(feed, latest(feed))} JOIN files USING (source_file)
        WHERE {KEPT[feed]} AND trip_id NOT IN (
            SELECT {trip_id(feed)} FROM {feed}_trips JOIN files USING (source_file) WHERE ingestion_at = replaced_at)"""
        for feed in FEED_NAMES
    ]
)

CHECK_DELIVERIES = f"""
SELECT *, CASE
    WHEN repeated_keys + null_rows + out_of_range_rows > 0 THEN 'fail' WHEN unknown_licences > 0 THEN 'warn' ELSE 'pass'
END AS status
FROM (
    SELECT source_file, ingestion_at, count(*) AS row_count,
        count(*) FILTER (occurrence = 2) AS repeated_keys,
        count(*)
            FILTER (hvfhs_license_num IS NULL OR base_passenger_fare + driver_pay + trip_miles IS NULL) AS null_rows,
        count(DISTINCT hvfhs_license_num)
            FILTER (hvfhs_license_num NOT IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')) AS unknown_licences,
        count(*) FILTER (base_passenger_fare < 0 OR driver_pay < 0 OR trip_miles <= 0) AS out_of_range_rows
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, ingestion_at, {KEY["fhvhv"]}) AS occurrence
        FROM fhvhv_trips)
    GROUP BY ALL)
"""

PENDING_ROWS = union_all_sql(
    [
        f"""WITH built AS (SELECT max(ingestion_at) AS mark FROM ({silver(feed, filter_by_arrival(feed, f"< {MARCH_START}"))}))
        SELECT '{feed}' AS feed, (FROM built) AS high_water_mark, count(*) AS pending_rows,
            count(DISTINCT (source_file, ingestion_at)) AS pending_deliveries,
            count(DISTINCT [{month(PICKUP[feed])}]) AS touched_months
        FROM {feed}_trips
        WHERE (ingestion_at > (FROM built)) IS NOT FALSE"""
        for feed in FEED_NAMES
    ]
)

TRIP_LINEAGE = f"""
SELECT {trip_id("yellow")} AS yellow_taxi_trip_id, count(*) AS copies,
    count(DISTINCT (source_file, ingestion_at)) AS deliveries,
    min(ingestion_at) AS first_seen, max(ingestion_at) AS last_seen,
    first(source_file ORDER BY ingestion_at DESC, source_file) AS last_file
FROM yellow_trips
GROUP BY {KEY["yellow"]}
"""

LAYER_RECONCILIATION = union_all_sql(
    [f"""SELECT '{feed}' AS feed, source_file, ingestion_at, bronze_rows,
            bronze_rows - ifnull(survivors, 0) AS duplicate_rows,
            ifnull(survivors - kept, 0) AS rejected_rows, ifnull(kept, 0) AS silver_rows
        FROM (SELECT source_file, ingestion_at, count(*) AS bronze_rows FROM {feed}_trips GROUP BY ALL)
        LEFT JOIN (
            SELECT source_file, ingestion_at, count(*) AS survivors, count(*) FILTER ({KEPT[feed]}) AS kept
            FROM {with_labels(feed, latest(feed))}
            GROUP BY ALL
        ) USING (source_file, ingestion_at)""" for feed in FEED_NAMES]
)

LATE_ARRIVALS = union_all_sql(
    [f"""SELECT '{feed}' AS feed, pickup_month, arrived_at, count(*) AS new_trips,
            (sum(count(*)) OVER (PARTITION BY pickup_month ORDER BY arrived_at))::BIGINT AS trips_so_far,
            trips_so_far / sum(count(*)) OVER (PARTITION BY pickup_month) AS share_so_far
        FROM (
            SELECT {month(PICKUP[feed])} AS pickup_month, min(ingestion_at) AS arrived_at
            FROM {feed}_trips
            GROUP BY {KEY[feed]})
        GROUP BY pickup_month, arrived_at""" for feed in FEED_NAMES]
)

_NOT_NUMERIC = (
    "(datetime|_at|_file|_num|_number|_fwd_flag|_request_flag|_match_flag|_ride_flag)$"
)

BRONZE_COLUMN_PROFILE = union_all_sql(
    [
        f"""SELECT '{feed}' AS feed, source_file, ingestion_at, column_name, count(*) AS row_count,
            count(*) - count(number) AS null_count,
            count(*) FILTER (isfinite(number) AND number < 0) AS negative_count,
            count(DISTINCT number) FILTER (isfinite(number)) AS distinct_count,
            min(number) FILTER (isfinite(number)) AS min_value,
            max(number) FILTER (isfinite(number)) AS max_value
        FROM (
            SELECT source_file, ingestion_at, COLUMNS(lambda name: NOT regexp_matches(name, '{_NOT_NUMERIC}'))::DOUBLE
            FROM {feed}_trips
        ) UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (source_file, ingestion_at))))
        GROUP BY ALL"""
        for feed in FEED_NAMES
    ]
)

COMPLETENESS_BY_VENDOR = union_all_sql(
    [
        f"""SELECT *, trips / sum(trips) OVER (PARTITION BY vendorid, pickup_month) AS share
        FROM (
            SELECT '{feed}' AS feed, vendorid, {month(PICKUP[feed])} AS pickup_month, data_completeness_flag,
                count(*) AS trips, count(*) - count(ratecodeid) AS null_rate_codes
            FROM ({SILVER[feed]})
            GROUP BY ALL)"""
        for feed in METERED
    ]
)

_RIDE_DETAILS = """
access_a_ride_flag airport_fee base_passenger_fare bcf cbd_congestion_fee congestion_surcharge driver_pay platform_fee
sales_tax shared_match_flag shared_request_flag tips tolls wav_match_flag wav_request_flag""".split()
_CHANGED = ", ".join(
    f"if(was.{column} IS DISTINCT FROM now.{column}, '{column}', NULL)"
    for column in _RIDE_DETAILS
)

REBUILD_DIFFERENCES = f"""
SELECT fhvhv_trip_id,
    CASE WHEN was.ingestion_at IS NULL THEN 'added' WHEN now.ingestion_at IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    if(change_type = 'changed', concat_ws(',', {_CHANGED}), NULL) AS changed_columns,
    was.base_passenger_fare AS old_fare, now.base_passenger_fare AS new_fare, was.tips AS old_tips, now.tips AS new_tips
FROM ({silver("fhvhv", filter_by_arrival("fhvhv", f"< {APRIL_START}"))}) AS was
FULL JOIN ({SILVER["fhvhv"]}) AS now USING (fhvhv_trip_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

TRIP_VERSION_HISTORY = f"""
WITH reported AS (
    SELECT {trip_id("fhvhv")} AS fhvhv_trip_id, base_passenger_fare, driver_pay, tips, ingestion_at AS valid_from
    FROM {latest("fhvhv", key=KEY["fhvhv"] + ", ingestion_at")}),
restated AS (
    SELECT * FROM reported SEMI JOIN ({SILVER["fhvhv"]}) USING (fhvhv_trip_id)
    QUALIFY [base_passenger_fare, driver_pay, tips] IS DISTINCT FROM
        lag([base_passenger_fare, driver_pay, tips]) OVER (PARTITION BY fhvhv_trip_id ORDER BY valid_from))
SELECT fhvhv_trip_id, (row_number() OVER in_order)::INTEGER AS version_number, base_passenger_fare, driver_pay, tips,
    valid_from, lead(valid_from) OVER in_order AS valid_to
FROM restated
WINDOW in_order AS (PARTITION BY fhvhv_trip_id ORDER BY valid_from)
"""

DAILY_RECONCILIATION = f"""
SELECT coalesce(kept.pickup_date, truth.pickup_date) AS pickup_date,
    coalesce(kept.pickup_location_id, truth.pickup_location_id) AS pickup_location_id,
    coalesce(kept.vendor_id, truth.vendor_id) AS vendor_id,
    kept.total_trips AS stored_trips, truth.total_trips AS true_trips,
    ifnull(true_trips, 0) - ifnull(stored_trips, 0) AS missing_trips,
    kept.total_revenue AS stored_revenue, truth.total_revenue AS true_revenue
FROM ({YELLOW_DAILY_REPLACE}) AS kept
FULL JOIN ({YELLOW_DAILY_INCREMENTAL}) AS truth USING (daily_zone_vendor_key)
WHERE missing_trips != 0 OR stored_revenue IS DISTINCT FROM true_revenue
"""

_RIDE = (
    "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid"
)

CORRECTED_FARE_RESENDS = f"""
SELECT yellow_taxi_trip_id AS superseded_id, first_value(yellow_taxi_trip_id) OVER ride AS current_id,
    total_amount AS superseded_total, first_value(total_amount) OVER ride AS current_total,
    ingestion_at AS superseded_at, first_value(ingestion_at) OVER ride AS current_at
FROM ({SILVER["yellow"]})
WHERE trip_duration IS NOT NULL AND total_amount >= 0
WINDOW ride AS (PARTITION BY {_RIDE}, passenger_count, trip_distance ORDER BY ingestion_at DESC, yellow_taxi_trip_id)
QUALIFY row_number() OVER ride > 1
"""

REFUND_MATCHING = f"""
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY {_RIDE}) AS ride,
        row_number() OVER (PARTITION BY {_RIDE}, total_amount ORDER BY ingestion_at, yellow_taxi_trip_id) AS turn
    FROM ({SILVER["yellow"]}))
SELECT reversal.yellow_taxi_trip_id AS reversal_id, reversal.total_amount, reversal.payment_type_id,
    reversal.row_quality_flag, reversal.ingestion_at AS reversal_ingestion_at,
    charge.yellow_taxi_trip_id AS charge_id, charge.ingestion_at AS charge_ingestion_at
FROM numbered AS reversal
LEFT JOIN numbered AS charge
    ON charge.ride = reversal.ride AND charge.turn = reversal.turn AND charge.total_amount = -reversal.total_amount
WHERE reversal.total_amount < 0
"""


def _fare_mismatches_sql(feed: str) -> str:
    columns = "fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge congestion_surcharge".split()
    columns += (
        ["cbd_congestion_fee", "airport_fee"]
        if feed == "yellow"
        else ["cbd_congestion_fee"]
    )
    component_sum = " + ".join(
        f"round({as_decimal(f'ifnull({column}, 0)')}, 2)" for column in columns
    )
    return f"""
    SELECT '{feed}' AS feed, {ID[feed]} AS trip_id, vendorid, row_quality_flag, total_amount,
        ({component_sum})::DOUBLE AS component_sum,
        (round({as_decimal("total_amount")}, 2) - ({component_sum}))::DOUBLE AS difference
    FROM ({SILVER[feed]})
    WHERE difference != 0"""


FARE_TOTAL_MISMATCHES = union_all_sql([_fare_mismatches_sql(feed) for feed in METERED])

NEAR_DUPLICATE_TRIPS = f"""
WITH rides AS (
    SELECT *, row_number() OVER (ORDER BY pickup_datetime, dropoff_datetime, fhvhv_trip_id) AS place
    FROM ({SILVER["fhvhv"]}))
SELECT ride.fhvhv_trip_id, ride.pickup_datetime, arg_min(earlier.fhvhv_trip_id, earlier.place) AS original_id,
    min(earlier.pickup_datetime) AS original_pickup_datetime, count(*) AS earlier_copies
FROM rides AS ride
JOIN rides AS earlier USING (hvfhs_license_num, dispatching_base_num, pulocationid, dolocationid, trip_miles)
WHERE earlier.place < ride.place
    AND abs(epoch_us(earlier.pickup_datetime) - epoch_us(ride.pickup_datetime)) <= 60000000
    AND abs(epoch_us(earlier.dropoff_datetime) - epoch_us(ride.dropoff_datetime)) <= 60000000
GROUP BY ALL
"""

AUDIT_SAMPLE = f"""
SELECT yellow_taxi_trip_id, vendorid, row_quality_flag, tpep_pickup_datetime, total_amount,
    count(*) OVER stratum AS stratum_trips, stratum_trips / ceil(stratum_trips / 100) AS weight
FROM ({SILVER["yellow"]})
WINDOW stratum AS (PARTITION BY vendorid, row_quality_flag)
QUALIFY row_number() OVER (stratum ORDER BY yellow_taxi_trip_id) <= ceil(stratum_trips / 100)
"""

_CODE_COLUMNS = [
    (FEED_NAMES, "pulocationid", "zone_lookups", "locationid"),
    (FEED_NAMES, "dolocationid", "zone_lookups", "locationid"),
    (METERED, "vendorid", "vendor_lookups", "vendorid"),
    (METERED, "ratecodeid", "rate_codes", "ratecodeid"),
    (METERED, "payment_type_id", "payment_types", "payment_type_id"),
    (("green",), "trip_type", "trip_types", "trip_type_id"),
]

ORPHAN_KEYS = union_all_sql(
    [
        f"""SELECT '{feed}' AS feed, '{column}' AS column_name, code, count(*) AS trips,
            code IN (SELECT {key} FROM {lookup}) AS once_known, min(pickup) AS first_pickup, max(pickup) AS last_pickup
        FROM (SELECT {column}::BIGINT AS code, {PICKUP[feed]} AS pickup FROM ({SILVER[feed]}))
        WHERE code IS NOT NULL
            AND code NOT IN (SELECT {key} FROM {current(lookup) if lookup.endswith("lookups") else lookup})
        GROUP BY code"""
        for feeds, column, lookup, key in _CODE_COLUMNS
        for feed in feeds
    ]
)
