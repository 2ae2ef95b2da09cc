"""Tests for the timestamp, surrogate key, SQL literal and money helpers."""

import hashlib
import math
import random
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.rows import make_df, utc, values
from tripflow.functions import money, times
from tripflow.functions.expressions import is_in, literal, named_columns
from tripflow.functions.keys import NULL_TOKEN, surrogate_key

TIMESTAMPS = [
    utc("1969-12-31 23:59:59.5"),
    utc("2024-11-03 05:30"),
    utc("2024-11-03 06:30"),
    utc("2025-02-01"),
    utc("2025-03-09 02:30:00.25"),
]


def evaluate(spark, *expressions):
    return values(spark.range(1), *expressions)[0]


def round_to_cents(amount: Decimal) -> float:
    return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_ntz_timestamps_and_dates_use_utc_regardless_of_session_time_zone(spark):
    df = make_df(spark, {"at": "timestamp"}, [(ts,) for ts in TIMESTAMPS])
    ntz_expr = times.to_utc_ntz("at")
    actual = values(
        df,
        ntz_expr,
        times.from_utc_ntz(ntz_expr),
        times.utc_day("at"),
        times.month_of(ntz_expr),
    )
    assert actual == [
        (ts.replace(tzinfo=None), ts, ts.date(), ts.date().replace(day=1))
        for ts in TIMESTAMPS
    ]


def test_elapsed_seconds_truncates_fractions_and_ignores_dst(spark):
    intervals = [
        ("2025-01-01 00:00:00.9", "2025-01-01 00:00:01.1"),
        ("2025-03-09 02:30", "2025-03-09 07:30:00.9"),
    ]
    df = make_df(
        spark,
        {"a": "timestamp", "b": "timestamp"},
        [(utc(start), utc(end)) for start, end in intervals],
    )
    elapsed_ntz_expr = times.elapsed_seconds_ntz(
        times.to_utc_ntz("a"), times.to_utc_ntz("b")
    )
    assert values(df, times.elapsed_seconds("a", "b"), elapsed_ntz_expr) == [
        (0, 0),
        (18000, 18000),
    ]


def test_durations_use_hh_mm_ss_format(spark):
    formatted = [
        times.format_duration(seconds)
        for seconds in ("1", "3661", "442800", "bigint(NULL)")
    ]
    assert evaluate(spark, *formatted) == ("00:00:01", "01:01:01", "12:00:00", None)
    assert evaluate(spark, times.parse_duration("'06:01:02'")) == 21662


def test_year_month_is_zero_for_null_date(spark):
    assert evaluate(
        spark, times.year_month("DATE '2025-01-31'"), times.year_month("date(NULL)")
    ) == (202501, 0)


def test_surrogate_key_is_md5_of_concatenated_values(spark):
    key = surrogate_key(
        "7",
        "TIMESTAMP_NTZ '2025-01-31 08:05:00.120'",
        "string(NULL)",
        "5D",
        "1e7D",
        "'é'",
    )
    concatenated = f"7-2025-01-31 08:05:00.12-{NULL_TOKEN}-5.0-1.0E7-é"
    assert evaluate(spark, key) == hashlib.md5(concatenated.encode()).hexdigest()


def test_literals_round_trip(spark):
    constants = (
        'it\'s \\n \n -- "x" ${spark.app.name}',
        -3,
        date(2025, 1, 31),
        utc("2025-03-09 02:30:00.000001"),
    )
    assert evaluate(spark, *map(literal, constants)) == constants
    assert evaluate(spark, literal(datetime(2025, 1, 1)), is_in("1", [])) == (
        utc("2025-01-01"),
        False,
    )


def test_money_functions_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    decimal_places = rng.choices([2, 2, 3], k=4000)
    rows = [
        (rng.randrange(1500), round(rng.uniform(-50, 50), digits))
        for digits in decimal_places
    ]
    rows += [(-1, 10.01), (-1, 10.02), (-2, 1.005), (-3, -1.005)]
    rows += [(-4, 0.1 + 0.2), (-5, 0.004999999999), (-6, 1e11 + 0.125)]
    amounts_by_group = defaultdict(list)
    for group, amount in rows:
        amounts_by_group[group].append(Decimal(repr(amount)))

    amounts_df = make_df(spark, {"group": "int", "amount": "double"}, rows)
    totals_df = amounts_df.groupBy("group").agg(
        *named_columns(total=money.money_sum("amount"), mean=money.money_mean("amount"))
    )
    assert values(totals_df, "group", "total", "mean") == [
        (
            group,
            round_to_cents(sum(amounts)),
            round_to_cents(sum(amounts) / len(amounts)),
        )
        for group, amounts in sorted(amounts_by_group.items())
    ]
    assert values(amounts_df, money.round_money("amount")) == sorted(
        round_to_cents(Decimal(repr(amount))) for _, amount in rows
    )


def test_money_sum_handles_nulls_and_extreme_values(spark):
    rows = [
        (1, None),
        (2, None),
        (2, 1.0),
        (3, math.inf),
        (3, 1.0),
        (4, 1e300),
        (5, math.nan),
        (5, 1.0),
    ]
    amounts_df = make_df(spark, {"group": "int", "amount": "double"}, rows)
    totals = dict(
        values(
            amounts_df.groupBy("group").agg(
                *named_columns(total=money.money_sum("amount"))
            ),
            "group",
            "total",
        )
    )
    assert math.isnan(totals.pop(5))
    assert totals == {1: None, 2: 1.0, 3: math.inf, 4: 1e300}
