"""DuckDB reference queries for the reports. The zone ranking has no query; it is tested with linear algebra."""

from tripflow.functions.sql import (
    as_decimal,
    duration_seconds,
    money_sum,
    month,
    seconds,
    union_all_sql,
    to_naive_utc,
)
from tripflow.plans.sql import (
    DIM_VENDOR,
    DIM_ZONE,
    DROPOFF,
    ID,
    METERED,
    PICKUP,
    SILVER,
    YELLOW_DAILY,
    current,
)

_ZONES = current("zone_lookups")
_VENDORS = current("vendor_lookups")

STAR_YELLOW = f"""
SELECT yellow_taxi_trip_id, tpep_pickup_datetime, trip_distance, total_amount, vendor_name, rate_code_name,
    payment_type_name, pickup.borough AS pickup_borough, pickup.zone AS pickup_zone,
    pickup.service_zone AS pickup_service_zone, dropoff.borough AS dropoff_borough, dropoff.zone AS dropoff_zone,
    dropoff.service_zone AS dropoff_service_zone
FROM ({SILVER["yellow"]})
LEFT JOIN {_VENDORS} USING (vendorid)
LEFT JOIN rate_codes USING (ratecodeid)
LEFT JOIN payment_types USING (payment_type_id)
LEFT JOIN {_ZONES} AS pickup ON pickup.locationid = pulocationid
LEFT JOIN {_ZONES} AS dropoff ON dropoff.locationid = dolocationid
"""

STAR_GREEN_CUBE = f"""
SELECT grouping(borough, trip_type_name, rate_code_name, payment_type_name)::INTEGER AS grouping_level,
    borough AS pickup_borough, trip_type_name, rate_code_name, payment_type_name,
    count(*) AS trips, {money_sum("trip_distance")} AS miles, {money_sum("total_amount")} AS revenue
FROM ({SILVER["green"]})
LEFT JOIN {_ZONES} ON locationid = pulocationid
LEFT JOIN trip_types ON trip_type_id = trip_type
LEFT JOIN rate_codes USING (ratecodeid)
LEFT JOIN payment_types USING (payment_type_id)
GROUP BY CUBE (borough, trip_type_name, rate_code_name, payment_type_name)
HAVING count(*) > 0
"""

STAR_FOR_HIRE = union_all_sql(
    [
        f"""SELECT '{feed}' AS feed, {ID[feed]} AS trip_id, dispatching_base_num, pickup_datetime,
            pulocationid::BIGINT AS pulocationid, dolocationid::BIGINT AS dolocationid,
            pickup.borough AS pickup_borough, pickup.zone AS pickup_zone,
            dropoff.borough AS dropoff_borough, dropoff.zone AS dropoff_zone
        FROM ({SILVER[feed]})
        LEFT JOIN {_ZONES} AS pickup ON pickup.locationid = pulocationid
        LEFT JOIN {_ZONES} AS dropoff ON dropoff.locationid = dolocationid"""
        for feed in ("fhv", "fhvhv")
    ]
)


def _valid_at_pickup(dim_alias: str) -> str:
    return f"""{to_naive_utc(f"{dim_alias}.valid_from")} <= tpep_pickup_datetime
        AND (tpep_pickup_datetime < {to_naive_utc(f"{dim_alias}.valid_to")} OR {dim_alias}.valid_to IS NULL)"""


STAR_AS_OF_PICKUP = f"""
SELECT yellow_taxi_trip_id, tpep_pickup_datetime, borough AS pickup_borough, zone AS pickup_zone,
    place.valid_from AS zone_valid_from, vendor_name, vendor_full_name, vendor.valid_from AS vendor_valid_from
FROM ({SILVER["yellow"]}) AS trip
LEFT JOIN ({DIM_ZONE}) AS place ON locationid = pulocationid AND {_valid_at_pickup("place")}
LEFT JOIN ({DIM_VENDOR}) AS vendor ON vendor.vendorid = trip.vendorid AND {_valid_at_pickup("vendor")}
"""

REVENUE_DASHBOARD = f"""
SELECT (grouping(pickup_month) + grouping(borough) + grouping(vendor_name))::INTEGER AS grouping_level,
    pickup_month, borough, vendor_name, sum(total_trips)::BIGINT AS trips, sum(total_passengers)::BIGINT AS passengers,
    {money_sum("total_tip_amount")} AS tips, {money_sum("total_revenue")} AS revenue,
    revenue / trips AS revenue_per_trip
FROM (SELECT *, date_trunc('month', pickup_date)::DATE AS pickup_month FROM ({YELLOW_DAILY}))
LEFT JOIN {_ZONES} ON locationid = pickup_location_id
LEFT JOIN {_VENDORS} ON vendorid = vendor_id
GROUP BY ROLLUP (pickup_month, borough, vendor_name)
HAVING count(*) > 0
"""

_OWN_NAMES = {
    "yellow": ("vendorid", "trip_distance", "fare_amount", "tip_amount"),
    "green": ("vendorid", "trip_distance", "fare_amount", "tip_amount"),
    "fhv": ("dispatching_base_num", "NULL", "NULL", "NULL"),
    "fhvhv": ("hvfhs_license_num", "trip_miles", "base_passenger_fare", "tips"),
}

ALL_TRIPS = union_all_sql(
    [
        f"""SELECT '{feed}' AS feed, {ID[feed]} AS trip_id, {operator}::VARCHAR AS operator_id,
            {PICKUP[feed]} AS pickup_datetime, {DROPOFF[feed]} AS dropoff_datetime,
            {seconds(PICKUP[feed], DROPOFF[feed])} AS duration_seconds, pulocationid::BIGINT AS pulocationid,
            dolocationid::BIGINT AS dolocationid, {miles} AS miles, {fare} AS fare, {tip} AS tip, ingestion_at
        FROM ({SILVER[feed]})"""
        for feed, (operator, miles, fare, tip) in _OWN_NAMES.items()
    ]
)

MARKET_SHARE = f"""
WITH shares AS (
    SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month, borough) AS share
    FROM (
        SELECT {month("pickup_datetime")} AS pickup_month, borough, feed, count(*) AS trips
        FROM ({ALL_TRIPS}) LEFT JOIN {_ZONES} ON locationid = pulocationid
        WHERE pickup_datetime IS NOT NULL
        GROUP BY ALL))
SELECT shares.*, earlier.share AS previous_share
FROM shares
LEFT JOIN shares AS earlier ON earlier.pickup_month + INTERVAL 1 MONTH = shares.pickup_month
    AND earlier.borough IS NOT DISTINCT FROM shares.borough AND earlier.feed = shares.feed
"""

TOP_DESTINATIONS = f"""
SELECT feed, pulocationid, (row_number() OVER (origin ORDER BY trips DESC, dolocationid))::INTEGER AS destination_rank,
    dolocationid, zone AS dropoff_zone, trips, trips / sum(trips) OVER origin AS share
FROM (
    SELECT feed, pulocationid, dolocationid, count(*) AS trips
    FROM ({ALL_TRIPS})
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL)
LEFT JOIN {_ZONES} ON locationid = dolocationid
WINDOW origin AS (PARTITION BY feed, pulocationid)
QUALIFY destination_rank <= 5
"""

WEEKLY_DEMAND_PROFILE = f"""
SELECT *, pickups / sum(pickups) OVER (PARTITION BY pulocationid) AS share_of_zone
FROM (
    SELECT pulocationid, isodow(pickup_datetime)::INTEGER AS pickup_weekday,
        hour(pickup_datetime)::INTEGER AS pickup_hour,
        count(*) FILTER (feed = 'yellow') AS yellow_pickups, count(*) FILTER (feed = 'green') AS green_pickups,
        count(*) FILTER (feed = 'fhv') AS fhv_pickups, count(*) FILTER (feed = 'fhvhv') AS fhvhv_pickups,
        count(*) AS pickups
    FROM ({ALL_TRIPS})
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL)
"""

_RIDES = f"(SELECT *, {duration_seconds('trip_duration')} AS ride_seconds FROM ({SILVER['fhvhv']}))"

PLATFORM_DAILY = f"""
SELECT hvfhs_license_num, pickup_datetime::DATE AS pickup_date, count(*) AS trips,
    {money_sum("base_passenger_fare")} AS total_fare, {money_sum("driver_pay")} AS total_driver_pay,
    {money_sum("tips")} AS total_tips, {money_sum("platform_fee")} AS total_platform_fee,
    sum(driver_pay) / (sum(ride_seconds) / 3600) AS pay_per_hour,
    count(*) FILTER (shared_request_flag = 'Y') AS shared_requests,
    count(*) FILTER (shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS shared_matches
FROM {_RIDES}
GROUP BY ALL
"""

PEAK_CONCURRENT_TRIPS = f"""
WITH moments AS (
    SELECT hvfhs_license_num, unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([1, -1]) AS step
    FROM {_RIDES}),
levels AS (SELECT *, sum(step) OVER (PARTITION BY hvfhs_license_num ORDER BY moment) AS in_progress FROM moments)
SELECT hvfhs_license_num, moment::DATE AS pickup_date, count(*) AS pickups, max(in_progress)::BIGINT AS peak_trips,
    first(moment ORDER BY in_progress DESC, moment) AS peak_at
FROM levels
WHERE step = 1
GROUP BY ALL
"""

WAIT_TIME_SERVICE = f"""
SELECT hvfhs_license_num, borough, wav_request_flag = 'Y' AS wav_requested, count(*) AS trips,
    list(waited ORDER BY waited)[(count(*) + 1) // 2] AS median_wait_seconds,
    list(waited ORDER BY waited)[(9 * count(*) + 9) // 10] AS p90_wait_seconds,
    avg(waited) AS mean_wait_seconds, avg((wav_match_flag = 'Y')::INTEGER) AS wav_match_share
FROM (SELECT *, {seconds("request_datetime", "pickup_datetime")} AS waited FROM {_RIDES})
LEFT JOIN {_ZONES} ON locationid = pulocationid
WHERE request_datetime <= pickup_datetime
GROUP BY ALL
"""

ZONE_NET_FLOW = f"""
SELECT *, (sum(net_flow) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start))::BIGINT AS net_flow_today
FROM (
    SELECT locationid, date_trunc('hour', moment) AS hour_start, count(*) FILTER (step < 0) AS departures,
        count(*) FILTER (step > 0) AS arrivals, sum(step)::BIGINT AS net_flow
    FROM (
        SELECT unnest([pulocationid, dolocationid]) AS locationid,
            unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([-1, 1]) AS step
        FROM {_RIDES})
    GROUP BY ALL)
"""

ROUTE_MATRIX = f"""
SELECT pulocationid, dolocationid, count(*) AS trips,
    list(ride_seconds ORDER BY ride_seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(ride_seconds ORDER BY ride_seconds)[(9 * count(*) + 9) // 10] AS p90_seconds,
    avg(trip_miles) AS avg_miles, avg(base_passenger_fare) AS avg_fare,
    sum(trip_miles) / (sum(ride_seconds) / 3600) AS miles_per_hour
FROM {_RIDES}
GROUP BY ALL
"""

FASTEST_ZONE_PATHS = f"""
WITH RECURSIVE routes AS MATERIALIZED ({ROUTE_MATRIX}),
hops AS (SELECT * FROM routes WHERE pulocationid != dolocationid AND trips >= 3),
busiest AS (SELECT pulocationid FROM routes GROUP BY pulocationid ORDER BY sum(trips) DESC, pulocationid LIMIT 1),
walks (locationid, travel_seconds, legs) AS (
    SELECT pulocationid, 0::BIGINT, 0 FROM busiest
    UNION ALL
    SELECT dolocationid, min(travel_seconds + median_seconds), legs + 1
    FROM walks JOIN hops ON pulocationid = locationid
    WHERE legs < (SELECT count(DISTINCT dolocationid) FROM hops)
    GROUP BY dolocationid, legs)
SELECT (FROM busiest) AS origin_id, locationid, travel_seconds, legs, median_seconds AS direct_seconds
FROM walks LEFT JOIN (FROM hops SEMI JOIN busiest USING (pulocationid)) ON dolocationid = locationid
QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY travel_seconds, legs) = 1
"""

FREQUENT_ROUTES = """
SELECT pulocationid, dolocationid, count(*) AS estimated_trips, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM fhvhv_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY estimated_trips * 1000 >= total_rows
"""

ZONE_ROLLING_TREND = f"""
WITH days AS (
    SELECT pickup_location_id, pickup_date, sum(total_trips)::BIGINT AS trips,
        {money_sum("ifnull(total_revenue, 0)")} AS revenue
    FROM ({YELLOW_DAILY})
    WHERE pickup_date IS NOT NULL
    GROUP BY ALL),
pairs AS (
    SELECT today.*, today.pickup_date - earlier.pickup_date AS ago, earlier.trips AS then_trips,
        earlier.revenue AS then_revenue
    FROM days AS today
    JOIN days AS earlier ON earlier.pickup_location_id IS NOT DISTINCT FROM today.pickup_location_id
        AND earlier.pickup_date BETWEEN today.pickup_date - 31 AND today.pickup_date)
SELECT pickup_location_id, pickup_date, trips, sum(if(ago < 7, then_trips, 0))::BIGINT AS trips_7d,
    sum(if(ago = 7, then_trips, 0))::BIGINT AS trips_week_ago, revenue,
    {money_sum("if(ago < 7, then_revenue, 0)")} AS revenue_7d,
    {money_sum("if(ago < day(pickup_date), then_revenue, 0)")} AS revenue_month_to_date
FROM pairs
GROUP BY ALL
"""

TIPPING_PROFILE = union_all_sql(
    [f"""SELECT *, trips / sum(trips) OVER (PARTITION BY payment_type_id) AS share
        FROM (
            SELECT '{feed}' AS feed, payment_type_id, least(tip * 100 // fare // 5 * 5, 50)::INTEGER AS tip_band,
                payment_type_name, count(*) AS trips, count(*) FILTER (tip = 0) AS untipped_trips,
                {money_sum("tip_amount")} AS total_tips
            FROM (
                SELECT *, round({as_decimal("tip_amount")} * 100)::HUGEINT AS tip,
                    round({as_decimal("fare_amount")} * 100)::HUGEINT AS fare
                FROM ({SILVER[feed]})
                WHERE row_quality_flag = 'valid' AND fare_amount >= 0.01 AND tip_amount >= 0 AND isfinite(tip_amount))
            LEFT JOIN payment_types USING (payment_type_id)
            GROUP BY ALL)""" for feed in METERED]
)

BASE_MONTHLY_ACTIVITY = f"""
SELECT dispatching_base_num, {month("pickup_datetime")} AS pickup_month, count(*) AS trips,
    count(*) FILTER (affiliated_base_number = dispatching_base_num) AS self_trips,
    count(*) FILTER (affiliated_base_number != dispatching_base_num) AS cross_base_trips,
    count(*) FILTER (affiliated_base_number IS NULL) AS independent_trips,
    count(DISTINCT nullif(affiliated_base_number, dispatching_base_num)) AS partner_bases,
    count(DISTINCT pickup_datetime::DATE) AS active_days,
    avg((pulocationid IS NOT NULL AND dolocationid IS NOT NULL)::INTEGER) AS zones_reported_share
FROM ({SILVER["fhv"]})
GROUP BY ALL
"""


def _normalise_base_number(text: str) -> str:
    return f"if(regexp_full_match(upper(trim({text}, ' ')), 'B[0-9]+'), upper(trim({text}, ' ')), NULL)"


BASE_NETWORKS = f"""
WITH RECURSIVE trips AS MATERIALIZED (
    SELECT {_normalise_base_number("dispatching_base_num")} AS sender, {_normalise_base_number("affiliated_base_number")} AS home FROM ({SILVER["fhv"]})),
links AS (SELECT DISTINCT unnest([sender, home]) AS one, unnest([home, sender]) AS other FROM trips),
reaches (base_number, reached) AS (
    SELECT one, one FROM links WHERE one IS NOT NULL
    UNION
    SELECT base_number, other FROM reaches JOIN links ON one = reached WHERE other IS NOT NULL)
SELECT *, (sum(dispatched_trips) OVER (PARTITION BY network_id))::BIGINT AS network_trips
FROM (
    SELECT base_number, min(reached) AS network_id, count(*) AS network_size,
        (SELECT count(*) FROM trips WHERE sender = base_number) AS dispatched_trips
    FROM reaches
    GROUP BY base_number)
"""
