"""Expected results of the warehouse table builds, expressed as DuckDB SQL."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from tripflow.functions.sql import (
    APRIL_START,
    MARCH_START,
    double_text,
    duration_text,
    hashed,
    money_mean,
    money_sum,
    rounded,
    seconds,
    union_all_sql,
    to_naive_utc,
)

FEED_NAMES = ("yellow", "green", "fhv", "fhvhv")
METERED = ("yellow", "green")
PICKUP = dict(
    zip(
        FEED_NAMES,
        (
            "tpep_pickup_datetime",
            "lpep_pickup_datetime",
            "pickup_datetime",
            "pickup_datetime",
        ),
    )
)
DROPOFF = {feed: pickup.replace("pickup", "dropoff") for feed, pickup in PICKUP.items()}
ID = dict(
    zip(
        FEED_NAMES,
        ("yellow_taxi_trip_id", "green_taxi_trip_id", "fhv_trip_id", "fhvhv_trip_id"),
    )
)

_METERED_KEY = "pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, total_amount"
KEY = {
    "yellow": f"vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, {_METERED_KEY}",
    "green": f"vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, {_METERED_KEY}",
    "fhv": "dispatching_base_num, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, "
    "affiliated_base_number, sr_flag",
    "fhvhv": "hvfhs_license_num, dispatching_base_num, originating_base_num, request_datetime, on_scene_datetime, "
    "pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_miles, trip_time",
}
VENDOR_GAP = {"yellow": "Incomplete_vendor_feed", "green": "Vendor_feed_incomplete"}
KEPT = dict.fromkeys(FEED_NAMES, "row_quality_flag NOT LIKE 'invalid%'") | {
    "fhv": "(row_quality = 'valid_row' AND dispatching_base_num IS NOT NULL)"
}


def filter_by_arrival(feed: str, condition: str) -> str:
    return f"(SELECT * FROM {feed}_trips WHERE ingestion_at {condition})"


def latest(feed: str, source: str | None = None, key: str | None = None) -> str:
    """Build SQL that keeps the latest record per key. Ties are broken column by column, with nulls last."""
    return f"""(
    SELECT * FROM {source or f"{feed}_trips"} AS delivered
    QUALIFY row_number() OVER (PARTITION BY {key or KEY[feed]} ORDER BY ingestion_at DESC, delivered) = 1)"""


def trip_id(feed: str) -> str:
    def format_column(column: str) -> str:
        if column.endswith("_datetime"):
            return to_naive_utc(column)
        if column.endswith(("_distance", "_amount", "_miles")):
            return double_text(column)
        return duration_text(column) if column == "trip_time" else column

    return hashed(*map(format_column, KEY[feed].split(", ")))


def _label_case_sql(column: str, rules: dict[str, str], otherwise: str) -> str:
    """Build a CASE expression that returns the label of the first matching rule."""
    cases = "".join(
        f"\n        WHEN {condition} THEN '{label}'"
        for label, condition in rules.items()
    )
    return f"\n    CASE{cases}\n        ELSE '{otherwise}'\n    END AS {column}"


def _non_positive_duration(feed: str) -> str:
    return f"{seconds(PICKUP[feed], DROPOFF[feed])} <= 0"


# Labelling rules and thresholds for each feed, in order of precedence.
def _metered_labels(
    feed: str, max_fare: int, passenger_label: str, refund_condition: str
) -> list[str]:
    completeness_rules = {
        "Not_recorded": "passenger_count = 0",
        VENDOR_GAP[
            feed
        ]: "passenger_count IS NULL AND ratecodeid IS NULL AND store_and_fwd_flag IS NULL",
        "Partial_null": "passenger_count IS NULL",
    }
    quality_rules = {
        "invalid_pickup_and_drop_time": _non_positive_duration(feed),
        "invalid_distance": "trip_distance NOT BETWEEN 0 AND 100",
        passenger_label: "passenger_count NOT BETWEEN 0 AND 6",
        "invalid_tax": "mta_tax < 0",
        "invalid_surcharge": "improvement_surcharge < 0",
        "invalid_fare_amount": f"fare_amount > {max_fare}",
        "suspicious_negative_fare": "fare_amount < 0 AND payment_type NOT IN (4, 6)",
        "suspicious_negative_total": "total_amount < 0 AND payment_type NOT IN (4, 6)",
        "valid_refund": f"({refund_condition}) AND payment_type IN (4, 6)",
    }
    return [
        _label_case_sql("data_completeness_flag", completeness_rules, "Complete"),
        _label_case_sql("row_quality_flag", quality_rules, "valid"),
    ]


_FOR_HIRE_QUALITY = {
    "invalid_pu_do_time": _non_positive_duration("fhv"),
    "invalid_pu_location": "pulocationid < 0",
    "invalid_do_location": "dolocationid < 0",
}
_FOR_HIRE_ZONES = {
    "unknown_pickup_dropoff_zone": "pulocationid IS NULL AND dolocationid IS NULL",
    "unknown_pickup_zone": "pulocationid IS NULL",
    "unknown_dropoff_zone": "dolocationid IS NULL",
}
_FOR_HIRE_DISPATCH = {
    "invalid_no_dispatcher": "dispatching_base_num IS NULL",
    "non_affiliated_or_independent": "affiliated_base_number IS NULL",
    "self_dispatched": "dispatching_base_num = affiliated_base_number",
}
_PLATFORM_ROUTING = {
    "unknown": "dispatching_base_num IS NULL",
    "direct_dispatch": "originating_base_num IS NULL",
    "same_base_dispatch": "dispatching_base_num = originating_base_num",
}
_PLATFORM_QUALITY = {
    "invalid_no_platform": "hvfhs_license_num IS NULL",
    "invalid_no_dispatcher": "dispatching_base_num IS NULL",
    "invalid_no_pickup_time": "pickup_datetime IS NULL",
    "invalid_no_dropoff_time": "dropoff_datetime IS NULL",
    "invalid_no_pickup_location": "pulocationid IS NULL",
    "invalid_no_dropoff_location": "dolocationid IS NULL",
    "invalid_trip_miles": "trip_miles IS NULL OR trip_miles <= 0 OR trip_miles > 150",
    "invalid_trip_time": "trip_time IS NULL OR trip_time <= 0 OR trip_time > 21600",
    "invalid_fare": "base_passenger_fare IS NULL OR base_passenger_fare NOT BETWEEN 0 AND 500",
    "invalid_driver_pay": "driver_pay IS NULL OR driver_pay NOT BETWEEN 0 AND base_passenger_fare",
    "invalid_duration": _non_positive_duration("fhvhv"),
}

_LABELS = {
    "yellow": _metered_labels("yellow", 500, "invalid_passenger", "fare_amount < 0"),
    "green": _metered_labels(
        "green", 400, "invalid_passenger_count", "fare_amount < 0 OR total_amount < 0"
    ),
    "fhv": [
        _label_case_sql("row_quality", _FOR_HIRE_QUALITY, "valid_row"),
        _label_case_sql("location_flag", _FOR_HIRE_ZONES, "Complete_pu_do_zone"),
        _label_case_sql(
            "dispatch_type_flag", _FOR_HIRE_DISPATCH, "cross_base_dispatch"
        ),
    ],
    "fhvhv": [
        _label_case_sql(
            "dispatch_routing_flag", _PLATFORM_ROUTING, "cross_base_dispatch"
        ),
        _label_case_sql("row_quality_flag", _PLATFORM_QUALITY, "valid"),
    ],
}


def with_labels(feed: str, source: str) -> str:
    return f"(SELECT *, {', '.join(_LABELS[feed])} FROM {source})"


def _wall_clock_columns(*columns: str) -> str:
    return ", ".join(f"{to_naive_utc(column)} AS {column}" for column in columns)


def _trip_time_columns(feed: str) -> str:
    elapsed = seconds(PICKUP[feed], DROPOFF[feed])
    return f"{_wall_clock_columns(PICKUP[feed], DROPOFF[feed])}, {duration_text(elapsed)} AS trip_duration"


def _fill_nulls(default: str, columns: str) -> str:
    return ", ".join(
        f"ifnull({column}, {default}) AS {column}" for column in columns.split()
    )


_SILVER_COLUMNS = (
    {feed: f"""
    vendorid, {_trip_time_columns(feed)}, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid,
    dolocationid, payment_type AS payment_type_id, {"trip_type," if feed == "green" else ""} fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
    {"airport_fee," if feed == "yellow" else ""} cbd_congestion_fee, ingestion_at, data_completeness_flag,
    row_quality_flag""" for feed in METERED}
    | {
        "fhv": f"""
    dispatching_base_num, {_trip_time_columns("fhv")}, pulocationid, dolocationid, sr_flag, affiliated_base_number,
    ingestion_at, location_flag, dispatch_type_flag""",
        "fhvhv": f"""
    hvfhs_license_num, dispatching_base_num, originating_base_num,
    {_wall_clock_columns("request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime")},
    {duration_text("trip_time")} AS trip_duration, pulocationid, dolocationid, trip_miles, base_passenger_fare,
    {_fill_nulls("0", "tolls")}, bcf, sales_tax, {_fill_nulls("0", "congestion_surcharge airport_fee cbd_congestion_fee tips")},
    driver_pay, {rounded("base_passenger_fare - driver_pay - ifnull(tips, 0)")} AS platform_fee,
    {_fill_nulls("'N'", "shared_request_flag shared_match_flag access_a_ride_flag wav_request_flag wav_match_flag")},
    dispatch_routing_flag, row_quality_flag, ingestion_at""",
    }
)


def silver(feed: str, source: str | None = None) -> str:
    return f"""
    SELECT {trip_id(feed)} AS {ID[feed]}, {_SILVER_COLUMNS[feed]}
    FROM {with_labels(feed, latest(feed, source))}
    WHERE {KEPT[feed]}"""


def _silver_after_first_run(feed: str, cutoff: str) -> str:
    return silver(feed, filter_by_arrival(feed, f"< {cutoff}"))


def _silver_after_two_runs(feed: str, cutoff: str) -> str:
    default_watermark = "'-infinity'" if feed in METERED else "'1900-01-01 00:00:00+00'"
    watermark = f"(SELECT coalesce(max(ingestion_at), {default_watermark}::TIMESTAMPTZ) FROM first_run)"
    return f"""
    WITH first_run AS ({_silver_after_first_run(feed, cutoff)}), second_run AS ({silver(feed, filter_by_arrival(feed, f"> {watermark}"))})
    SELECT * FROM first_run ANTI JOIN second_run USING ({ID[feed]})
    UNION ALL
    SELECT * FROM second_run"""


SILVER = {feed: silver(feed) for feed in FEED_NAMES}
SILVER_YELLOW = SILVER["yellow"]
SILVER_GREEN = SILVER["green"]
SILVER_FHV = SILVER["fhv"]
SILVER_FHVHV = SILVER["fhvhv"]

SILVER_YELLOW_INCREMENTAL = _silver_after_two_runs("yellow", MARCH_START)
SILVER_GREEN_INCREMENTAL = _silver_after_two_runs("green", MARCH_START)
SILVER_FHV_INCREMENTAL = _silver_after_two_runs("fhv", MARCH_START)
SILVER_FHVHV_INCREMENTAL = _silver_after_two_runs("fhvhv", MARCH_START)

FACT_YELLOW = _silver_after_two_runs("yellow", APRIL_START)
FACT_GREEN = _silver_after_two_runs("green", APRIL_START)
FACT_FHV = _silver_after_two_runs("fhv", APRIL_START)
FACT_FHVHV = _silver_after_two_runs("fhvhv", APRIL_START)

BACKFILL_MONTH = f"""
SELECT fhvhv_trip_id, hvfhs_license_num, pickup_datetime, pulocationid, base_passenger_fare, driver_pay, tips,
    ingestion_at
FROM (
    SELECT * FROM ({SILVER_FHVHV}) WHERE strftime(pickup_datetime, '%Y-%m') = '2025-01'
    UNION ALL
    SELECT * FROM ({SILVER_FHVHV_INCREMENTAL}) WHERE strftime(pickup_datetime, '%Y-%m') != '2025-01')
"""

BACKFILL_WITH_BACKLOG = f"""
SELECT refreshed.*,
    if(strftime(refreshed.pickup_datetime, '%Y-%m') = '2025-01', refreshed.ingestion_at, first_run.ingestion_at)
        AS ingestion_at_after_backfill
FROM ({BACKFILL_MONTH}) AS refreshed
LEFT JOIN ({_silver_after_first_run("fhvhv", MARCH_START)}) AS first_run USING (fhvhv_trip_id)
"""


def daily_summary(trips: str) -> str:
    return f"""
    SELECT {hashed("pickup_date", "pickup_location_id", "vendor_id")} AS daily_zone_vendor_key, *
    FROM (
        SELECT tpep_pickup_datetime::DATE AS pickup_date, pulocationid AS pickup_location_id, vendorid AS vendor_id,
            count(*) AS total_trips,
            sum(passenger_count)::BIGINT AS total_passengers,
            {money_sum("trip_distance")} AS total_trip_distance,
            {money_sum("fare_amount")} AS total_fare_amount,
            {money_sum("tip_amount")} AS total_tip_amount,
            {money_sum("total_amount")} AS total_revenue,
            {money_mean("fare_amount")} AS avg_fare_per_trip,
            {money_mean("trip_distance")} AS avg_trip_distance,
            max(ingestion_at) AS max_ingestion_at
        FROM ({trips})
        GROUP BY ALL)"""


YELLOW_DAILY = daily_summary(SILVER_YELLOW)
YELLOW_DAILY_INCREMENTAL = daily_summary(SILVER_YELLOW_INCREMENTAL)
YELLOW_DAILY_REPLACE = f"""
WITH first_summary AS ({daily_summary(_silver_after_first_run("yellow", MARCH_START))}),
new_trips AS (
    SELECT * FROM ({SILVER_YELLOW_INCREMENTAL})
    WHERE (ingestion_at > (SELECT max(max_ingestion_at) FROM first_summary)) IS NOT FALSE),
new_summary AS ({daily_summary("SELECT * FROM new_trips")})
SELECT * FROM first_summary ANTI JOIN new_summary USING (daily_zone_vendor_key)
UNION ALL
SELECT * FROM new_summary
"""

_WITHOUT_FIRST_MARCH_DELIVERY = f"""(
    SELECT * FROM yellow_trips
    ANTI JOIN (
        SELECT source_file, ingestion_at FROM {filter_by_arrival("yellow", f">= {MARCH_START}")}
        ORDER BY ingestion_at, source_file LIMIT 1
    ) USING (source_file, ingestion_at))"""
RETRACT_DELIVERY = f"""
SELECT *, total_trips AS silver_rows, total_trips AS fact_rows, total_tip_amount AS fact_tips
FROM ({daily_summary(silver("yellow", _WITHOUT_FIRST_MARCH_DELIVERY))})
"""


def current(lookup: str) -> str:
    return f"(SELECT * EXCLUDE (snapshot_at) FROM {lookup} QUALIFY snapshot_at = max(snapshot_at) OVER ())"


def _scd2_versions(snapshots: str, key: str, tracked_columns: str) -> str:
    """Build SCD Type 2 SQL. A version is valid from its first snapshot until the next snapshot without its values."""
    match_condition = " AND ".join(
        f"later.{column} IS NOT DISTINCT FROM seen.{column}"
        for column in (key, *tracked_columns.split(", "))
    )
    return f"""
    SELECT {key}, {tracked_columns}, {hashed(key, to_naive_utc("min(snapshot_at)"))} AS scd_id,
        min(snapshot_at) AS updated_at, min(snapshot_at) AS valid_from, valid_to
    FROM (
        SELECT *, (
            SELECT min(run.snapshot_at) FROM (SELECT DISTINCT snapshot_at FROM {snapshots}) AS run
            WHERE run.snapshot_at > seen.snapshot_at
                AND NOT EXISTS (FROM {snapshots} AS later WHERE later.snapshot_at = run.snapshot_at AND {match_condition})
        ) AS valid_to
        FROM {snapshots} AS seen)
    GROUP BY {key}, {tracked_columns}, valid_to"""


_ZONE_COLUMNS = ("locationid", "borough, zone, service_zone")
_VENDOR_COLUMNS = ("vendorid", "vendor_name, vendor_full_name, tpep_provider")
DIM_ZONE = _scd2_versions("zone_lookups", *_ZONE_COLUMNS)
DIM_VENDOR = _scd2_versions("vendor_lookups", *_VENDOR_COLUMNS)

DIM_CODES = """
SELECT * FROM (
    SELECT 'dim_rate_code', * FROM rate_codes
    UNION ALL SELECT 'dim_payment_type', *, NULL FROM payment_types
    UNION ALL SELECT 'dim_trip_type', * FROM trip_types
) AS codes (dimension, code, code_name, description, remark)
"""


def _row_checks(feed: str) -> list[tuple[str, str, str, str]]:
    """Return (column, check type, severity, condition) per row-level check. Only a false condition is a failure."""
    time_columns = f"{PICKUP[feed]} {DROPOFF[feed]}"
    if feed in METERED:
        required_columns = f"vendorid {time_columns} trip_distance fare_amount pulocationid dolocationid"
        accepted_codes = {
            "vendorid": "1, 2, 6, 7",
            "payment_type_id": "1, 2, 3, 4, 5, 6",
            "ratecodeid": "1, 2, 3, 4, 5, 6, 99",
        }
        accepted_flags = {
            "data_completeness_flag": f"'Complete', 'Not_recorded', 'Partial_null', '{VENDOR_GAP[feed]}'",
            "row_quality_flag": "'valid', 'valid_refund', 'suspicious_negative_fare', 'suspicious_negative_total'",
        }
        ranges = {"trip_distance": ">= 0", "pulocationid": "> 0", "dolocationid": "> 0"}
    elif feed == "fhv":
        required_columns, accepted_codes, ranges = (
            f"dispatching_base_num {time_columns}",
            {},
            {},
        )
        accepted_flags = {
            "dispatch_type_flag": "'self_dispatched', 'cross_base_dispatch', 'non_affiliated_or_independent'"
        }
    else:
        required_columns = "hvfhs_license_num base_passenger_fare driver_pay trip_miles"
        accepted_codes = {"hvfhs_license_num": "'HV0002', 'HV0003', 'HV0004', 'HV0005'"}
        accepted_flags = {
            "dispatch_routing_flag": "'direct_dispatch', 'same_base_dispatch', 'cross_base_dispatch', 'unknown'"
        }
        ranges = {
            "base_passenger_fare": ">= 0",
            "driver_pay": ">= 0",
            "trip_miles": "> 0",
        }
    warn_columns = ("payment_type_id", "ratecodeid", "hvfhs_license_num")
    return [
        *(
            (column, "not_null", "error", f"{column} IS NOT NULL")
            for column in (ID[feed], *required_columns.split(), *accepted_flags)
        ),
        *(
            (
                column,
                "accepted_values",
                "warn" if column in warn_columns else "error",
                f"{column} IN ({values})",
            )
            for column, values in (accepted_codes | accepted_flags).items()
        ),
        *(
            (column, "expression", "error", f"{column} {bound}")
            for column, bound in ranges.items()
        ),
    ]


def _check_report(tables: dict[str, str]) -> str:
    count_queries = (
        [
            f"""SELECT '{feed}', '{ID[feed]}', 'unique', 'error', count(*)
        FROM (SELECT 1 FROM checked_{feed} GROUP BY {ID[feed]} HAVING count({ID[feed]}) > 1)"""
            for feed in FEED_NAMES
        ]
        + [
            f"""SELECT '{feed}', '{column}', '{check_type}', '{severity}',
            count({f"DISTINCT {column}" if check_type == "accepted_values" else "*"})
        FROM checked_{feed} WHERE NOT ({condition})"""
            for feed in FEED_NAMES
            for column, check_type, severity, condition in _row_checks(feed)
        ]
    )
    return f"""
    {_checked_tables_cte(tables)}
    SELECT *, if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
    FROM ({union_all_sql(count_queries)}) AS counts (feed, column_name, check_type, severity, failures)"""


def _checked_tables_cte(tables: dict[str, str]) -> str:
    return "WITH " + ", ".join(
        f"checked_{feed} AS MATERIALIZED ({query})" for feed, query in tables.items()
    )


CHECK_REPORT = _check_report(SILVER)

CHECK_FAILING_ROWS = _checked_tables_cte(SILVER) + union_all_sql(
    [
        f"""SELECT '{feed}' AS feed, {ID[feed]} AS trip_id, '{column}' AS column_name, '{check_type}' AS check_type,
            '{severity}' AS severity, {column}::VARCHAR AS bad_value
        FROM checked_{feed} WHERE NOT ({condition})"""
        for feed in FEED_NAMES
        for column, check_type, severity, condition in _row_checks(feed)
    ]
)


def _applied_snapshots(lookup: str, runs: int) -> str:
    """Build SQL that selects the lookup snapshots applied by the first ``runs`` refreshes (1 or 2)."""
    latest_times = [
        f"max(snapshot_at) FILTER (snapshot_at < {MARCH_START}) OVER ()",
        "max(snapshot_at) OVER ()",
    ]
    return f"(SELECT * FROM {lookup} QUALIFY snapshot_at IN ({', '.join(latest_times[:runs])}))"


class StoredTable(NamedTuple):
    """SQL for a table's rows after each of two refreshes, plus its change timestamp and pickup columns."""

    layer: str
    rows: tuple[str, str]
    stamp: str = "NULL::TIMESTAMPTZ"
    pickup: str = "NULL::DATE"


def _stored_tables() -> Iterator[tuple[str, StoredTable]]:
    for feed in FEED_NAMES:
        trip_ctes = f"first_{feed}", f"second_{feed}"
        yield f"silver_{feed}", StoredTable(
            "silver", trip_ctes, "ingestion_at", PICKUP[feed]
        )
        yield f"fact_{feed}", StoredTable(
            "gold", trip_ctes, "ingestion_at", PICKUP[feed]
        )
    daily_summaries = (
        f"({daily_summary('FROM first_yellow')})",
        f"({daily_summary('FROM second_yellow')})",
    )
    yield "yellow_daily", StoredTable(
        "gold", daily_summaries, "max_ingestion_at", "pickup_date"
    )
    for name, columns in (("zone", _ZONE_COLUMNS), ("vendor", _VENDOR_COLUMNS)):
        snapshots_by_run = [
            _applied_snapshots(f"{name}_lookups", runs) for runs in (1, 2)
        ]
        versions = tuple(
            f"({_scd2_versions(snapshots, *columns)})" for snapshots in snapshots_by_run
        )
        yield f"{name}_lookups", StoredTable(
            "seeds", tuple(map(current, snapshots_by_run))
        )
        yield f"{name}_history", StoredTable("snapshots", versions, "valid_from")
        yield f"dim_{name}", StoredTable("gold", versions, "valid_from")
    for name in ("rate_code", "payment_type", "trip_type"):
        yield f"{name}s", StoredTable("seeds", (f"{name}s",) * 2)
        yield f"dim_{name}", StoredTable("gold", (f"{name}s",) * 2)


STORED_TABLES = dict(_stored_tables())
WITH_BOTH_RUNS = "WITH " + ", ".join(
    f"first_{feed} AS MATERIALIZED ({_silver_after_first_run(feed, MARCH_START)}), "
    f"second_{feed} AS MATERIALIZED ({_silver_after_two_runs(feed, MARCH_START)})"
    for feed in FEED_NAMES
)


def _table_stats_sql(name: str, is_refreshed: bool) -> str:
    table = STORED_TABLES[name]
    aggregates = f"count(*) AS row_count, max({table.stamp}) AS latest_change"
    return (
        f"SELECT '{name}' AS table_name, {aggregates} FROM {table.rows[is_refreshed]}"
    )


_MISSED_CHECKS = f"""
    SELECT 'silver_' || feed AS table_name,
        count(*) FILTER (status = 'fail') AS failed_checks,
        count(*) FILTER (status = 'warn') AS warned_checks
    FROM ({_check_report({feed: f"FROM second_{feed}" for feed in FEED_NAMES})})
    GROUP BY ALL"""

REFRESH_ALL = f"""
{WITH_BOTH_RUNS}
SELECT *
FROM ({union_all_sql([_table_stats_sql(name, True) for name, table in STORED_TABLES.items() if table.layer in ("silver", "gold")])})
LEFT JOIN ({_MISSED_CHECKS}) USING (table_name)
"""

# Stages in execution order, and the number of the call that first refreshes each table or layer.
_CALLS = ("silver", "gold", "lookups", "histories", "silver", "gold", "checks")
_REFRESHED_BY = {"silver_yellow": 1, "fact_yellow": 2, "yellow_daily": 2}
_LAYER_REFRESHED_BY = {"seeds": 3, "snapshots": 4, "silver": 5, "gold": 6}
_STATES = [
    f"""SELECT call_number, stage, sizes.* FROM calls, ({_table_stats_sql(name, is_refreshed)}) AS sizes
    WHERE (call_number >= {_REFRESHED_BY.get(name, _LAYER_REFRESHED_BY[table.layer])}) = {is_refreshed}"""
    for name, table in STORED_TABLES.items()
    for is_refreshed in (False, True)
]

REFRESH_BY_STAGE = f"""
{WITH_BOTH_RUNS}, calls (call_number, stage) AS (VALUES {", ".join(map(str, enumerate(_CALLS, start=1)))})
SELECT *
FROM ({union_all_sql(_STATES)})
LEFT JOIN (SELECT 'checks' AS stage, * FROM ({_MISSED_CHECKS})) USING (stage, table_name)
"""
