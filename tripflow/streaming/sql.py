"""DuckDB SQL for the expected output of each streaming job after all input is processed.

The ingestion jobs have no query: their timestamps come from the system clock, and rescued data is free-form JSON.
"""

from tripflow.functions.sql import money_sum
from tripflow.plans.sql import KEPT, current, daily_summary, with_labels, silver


def _latest_valid_records_sql(feed: str) -> str:
    label_column = (
        "dispatch_routing_flag" if feed == "fhvhv" else "data_completeness_flag"
    )
    valid_sql = f"SELECT * EXCLUDE ({label_column}, row_quality_flag) FROM {with_labels(feed, f'{feed}_trips')} WHERE {KEPT[feed]}"
    return silver(feed, f"({valid_sql})")


SCHEMA_DRIFT_REPORT = """
WITH misfits AS (
    SELECT source_file,
        COLUMNS('vendorid|locationid') NOT BETWEEN -2147483648 AND 2147483647,
        COLUMNS('passenger_count|ratecodeid') % 1 != 0,
        NOT regexp_full_match(payment_type, ' *[+-]?[0-9]+ *') AS payment_type,
        COLUMNS('surge_factor|meter_note') IS NOT NULL
    FROM yellow_drifted),
sizes AS (
    SELECT source_file, count(*) AS file_rows
    FROM (SELECT source_file FROM yellow_trips UNION ALL SELECT source_file FROM yellow_drifted)
    GROUP BY ALL)
SELECT source_file, column_name, count(*) AS rescued_rows, count(*) / max(file_rows) AS share
FROM misfits UNPIVOT (is_rescued FOR column_name IN (COLUMNS(* EXCLUDE source_file))) JOIN sizes USING (source_file)
WHERE is_rescued
GROUP BY ALL
"""

STREAM_SILVER_FHVHV = _latest_valid_records_sql("fhvhv")

STREAM_YELLOW_DAILY = daily_summary(_latest_valid_records_sql("yellow"))

STREAM_DEDUP_FHV = (
    "SELECT DISTINCT * EXCLUDE (source_file, ingestion_at) FROM fhv_trips"
)

STREAM_ZONE_DEMAND = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, pulocationid, borough, zone,
    count(*) AS pickups, {money_sum("base_passenger_fare")} AS total_fare
FROM (
    SELECT *, to_timestamp((floor(epoch(pickup_datetime) / 1800) - unnest([0, 1])) * 1800) AS window_start
    FROM fhvhv_trips
    WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL)
LEFT JOIN {current("zone_lookups")} ON pulocationid = locationid
GROUP BY ALL
"""

STREAM_QUALITY_MONITOR = f"""
SELECT source_file, ingestion_at, row_quality_flag, count(*) AS row_count,
    row_quality_flag LIKE 'invalid%' AS quarantined,
    count(*) / sum(count(*)) OVER (PARTITION BY source_file, ingestion_at) AS share
FROM {with_labels("green", "green_trips")}
GROUP BY source_file, ingestion_at, row_quality_flag
"""

STREAM_BASE_SESSIONS = """
WITH paused AS (
    SELECT *, epoch_us(pickup_datetime) - lag(epoch_us(pickup_datetime))
        OVER (PARTITION BY dispatching_base_num ORDER BY pickup_datetime) AS pause
    FROM fhv_trips
    WHERE dispatching_base_num IS NOT NULL AND pickup_datetime IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000)
        OVER (PARTITION BY dispatching_base_num ORDER BY pickup_datetime) AS session_number
    FROM paused)
SELECT dispatching_base_num, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
    count(*) AS records, count(*) - count(pulocationid) AS records_without_zone
FROM numbered
GROUP BY dispatching_base_num, session_number
"""
