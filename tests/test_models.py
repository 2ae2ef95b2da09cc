"""Tests of models and approximations against exact solutions, error bounds or later held-out trips."""

import os
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows, connect_duckdb
from tests.rows import bronze, make_trip, utc, values
from tests.test_operators import solve_page_rank
from tripflow.audits.queries import approx_distinct_trips, approx_fare_quantiles
from tripflow.feeds import FHVHV, YELLOW
from tripflow.models import queries
from tripflow.models.anomalies import score_trips
from tripflow.models.demand import cluster_zones, forecast_pickups
from tripflow.models.rides import predict_durations, predict_tips
from tripflow.models.tariffs import fit_tariffs
from tripflow.plans import sql
from tripflow.plans.catalog import BronzeExport
from tripflow.plans.silver import clean
from tripflow.reports.queries import zone_rank
from tripflow.reports.sql import ALL_TRIPS
from tripflow.session import materialise

CUTOFF = utc("2025-03-01")


@pytest.fixture(scope="module")
def rides(awkward_db) -> pd.DataFrame:
    return awkward_db.sql(
        f"SELECT *, epoch(trip_duration::INTERVAL) AS seconds FROM ({sql.SILVER_FHVHV})"
    ).df()


@pytest.fixture(scope="module")
def large_dir() -> str:
    """Return the path to an export large enough that sketches are no longer exact."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


def silver(spark, feed, rows):
    return materialise(clean(bronze(spark, feed, *rows), feed))


def test_distinct_trip_estimates_are_within_two_percent(spark, large_dir):
    result_df = approx_distinct_trips(spark, large_dir)
    rows = values(
        result_df,
        "feed",
        "source_file",
        "unix_micros(ingestion_at)",
        "bronze_rows",
        "distinct_trips",
    )
    estimates = {row[:4]: row[4] for row in rows}
    exact_counts = {
        row[:4]: row[4]
        for feed, key in sql.KEY.items()
        for row in connect_duckdb(large_dir)
        .sql(
            f"""SELECT '{feed}', source_file, epoch_us(ingestion_at), count(*), count(DISTINCT ({key}))
            FROM {feed}_trips GROUP BY GROUPING SETS ((source_file, ingestion_at), ())"""
        )
        .fetchall()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.02, abs=2)


def test_fare_quantiles_are_within_rank_error_bound(spark, large_dir):
    fare_columns = {
        "yellow": "fare_amount",
        "green": "fare_amount",
        "fhvhv": "base_passenger_fare",
    }
    fares_by_group = {
        (feed, zone): np.sort(fares)
        for feed, fare_column in fare_columns.items()
        for zone, fares in connect_duckdb(large_dir)
        .sql(
            f"SELECT pulocationid, list({fare_column}) FROM {feed}_trips WHERE isfinite({fare_column}) GROUP BY ALL"
        )
        .fetchall()
    }
    for feed, zone, count, *estimates, max_fare in approx_fare_quantiles(
        spark, large_dir
    ).collect():
        fares = fares_by_group.pop((feed, zone))
        assert (count, max_fare) == (len(fares), fares[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                abs(np.flatnonzero(fares == estimate) + 1 - quantile * count).min()
                <= 0.001 * count + 1
            )
    assert not fares_by_group


def test_zone_rank_matches_exact_page_rank(spark, awkward_dir, awkward_db):
    flows = awkward_db.sql(f"""SELECT pulocationid, dolocationid, count(*) AS trips
        FROM ({ALL_TRIPS}) WHERE pulocationid != dolocationid GROUP BY ALL""").df()
    result = zone_rank(spark, awkward_dir).toPandas().set_index("locationid")
    assert result.score.to_dict() == pytest.approx(
        solve_page_rank(flows.to_numpy()), rel=1e-8
    )
    for count_column, zone_column in (
        ("trips_out", "pulocationid"),
        ("trips_in", "dolocationid"),
    ):
        assert (
            result[count_column].to_dict()
            == flows.groupby(zone_column)
            .trips.sum()
            .reindex(result.index, fill_value=0)
            .to_dict()
        )


def test_tariffs_match_least_squares_solution(spark, awkward_dir, awkward_db):
    expected = {}
    for feed in sql.METERED:
        for vendor, fares, miles, minutes in awkward_db.sql(
            f"""SELECT vendorid, list(fare_amount), list(trip_distance), list(duration)
            FROM (
                SELECT *, floor(epoch({sql.DROPOFF[feed]} - {sql.PICKUP[feed]})) / 60 AS duration
                FROM ({sql.SILVER[feed]}))
            WHERE ratecodeid = 1 AND row_quality_flag = 'valid' AND fare_amount > 0
                AND trip_distance > 0 AND trip_distance < 50 AND duration < 180
            GROUP BY ALL HAVING count(*) >= 30"""
        ).fetchall():
            coefficients, [rss], *_ = np.linalg.lstsq(
                np.column_stack([np.ones(len(fares)), miles, minutes]), fares
            )
            expected[feed, vendor] = pytest.approx(
                (len(fares), *coefficients, np.sqrt(rss / len(fares))), rel=1e-9
            )
    assert {
        row[:2]: row[2:]
        for row in queries.fare_tariff_fit(spark, awkward_dir).collect()
    } == expected


def test_tariff_is_null_for_constant_or_collinear_features(spark):
    feature_generators = {
        1: lambda n: (n / 10, n * n),
        2: lambda n: (0.7, n * 60),
        3: lambda n: (n / 10, n * 21 + 60),
    }
    rows = [
        make_trip(
            YELLOW,
            seconds=seconds,
            vendorid=vendor,
            trip_distance=miles,
            fare_amount=3 + 2 * miles + seconds / 120,
        )
        for vendor, make_features in feature_generators.items()
        for miles, seconds in map(make_features, range(1, 31))
    ]
    tariffs_df = fit_tariffs(silver(spark, YELLOW, rows), YELLOW)
    actual = values(
        tariffs_df, "vendorid", "flag_drop", "per_mile", "per_minute", "rmse"
    )
    assert actual == [
        pytest.approx((1, 3, 2, 0.5, 0), abs=1e-6),
        (2, *[None] * 4),
        (3, *[None] * 4),
    ]


def test_duration_predictions_outperform_median_baseline(spark, awkward_dir, rides):
    is_train = rides.pickup_datetime < "2025-03-01"
    result = (
        queries.trip_time_prediction(spark, awkward_dir)
        .toPandas()
        .set_index("fhvhv_trip_id")
    )
    assert (
        result.actual_seconds.to_dict()
        == rides[~is_train].set_index("fhvhv_trip_id").seconds.to_dict()
    )
    assert result.predicted_seconds.between(1, 21600).all()
    baseline_mae = (
        (result.actual_seconds - rides[is_train].seconds.median()).abs().mean()
    )
    assert (
        result.actual_seconds - result.predicted_seconds
    ).abs().mean() < 0.4 * baseline_mae


def test_tip_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, awkward_dir, rides
):
    holdout = rides[rides.pickup_datetime >= "2025-03-01"].set_index("fhvhv_trip_id")
    result = (
        queries.tip_propensity(spark, awkward_dir).toPandas().set_index("fhvhv_trip_id")
    )
    assert result.tipped.to_dict() == (holdout.tips > 0).to_dict()
    assert result.tip_probability.between(0, 1).all()
    num_tipped = result.tipped.sum()
    num_untipped = (~result.tipped).sum()
    assert (
        result.tip_probability.rank()[result.tipped].mean() - (num_tipped + 1) / 2
    ) / num_untipped > 0.65
    assert result.tip_probability.mean() == pytest.approx(
        result.tipped.mean(), abs=0.03
    )


@pytest.mark.parametrize(
    ("predict", "expected"), [(predict_durations, 600), (predict_tips, 0)]
)
def test_models_train_only_on_trips_before_cutoff(spark, predict, expected):
    train_trip = make_trip(FHVHV, "2025-02-28 23:59:59.999999", tips=None)
    holdout_trip = make_trip(
        FHVHV,
        "2025-03-01",
        pulocationid=999,
        hvfhs_license_num="new",
        trip_time=5000,
        tips=9.0,
    )
    trips_df = silver(spark, FHVHV, [train_trip, holdout_trip])
    assert [row[2] for row in predict(trips_df, CUTOFF).collect()] == [
        pytest.approx(expected, abs=1e-6)
    ]
    no_history_df = predict(trips_df, utc("2025-01-01"))
    assert (no_history_df.count(), len(no_history_df.columns)) == (0, 3)


@pytest.mark.parametrize(
    "query", [queries.trip_time_prediction, queries.tip_propensity]
)
def test_fit_raises_when_not_converged(spark, sample_dir, monkeypatch, query):
    """Non-convergence raises an error, which implies that the successful fits in the tests above converged."""
    monkeypatch.setattr("tripflow.models.rides.SAFETY_LIMIT", 5)
    with pytest.raises(ArithmeticError, match="not converged"):
        query(spark, sample_dir)


def test_zone_clusters_are_a_fixed_point_of_k_means(spark, awkward_dir, rides):
    hourly_counts = pd.crosstab(rides.pulocationid, rides.pickup_datetime.dt.hour)
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 24]
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)
    result = (
        queries.zone_demand_clusters(spark, awkward_dir)
        .toPandas()
        .set_index("pulocationid")
        .sort_index()
    )
    assert result.trips.to_dict() == hourly_counts.sum(axis=1).to_dict()
    assert result.peak_hour.to_dict() == hourly_counts.idxmax(axis=1).to_dict()
    assert list(result.cluster_id.unique()) == [0, 1, 2, 3]

    centroids = profiles.groupby(result.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert result.centre_distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result)), result.cluster_id]
    )
    assert result.centre_distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (result.centre_distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    ("hours", "clusters"), [([9, 9], [0, 0]), ([9, 17, 9, 3], [0, 1, 0, 2])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, clusters):
    rows = [
        make_trip(FHVHV, f"2025-01-15 {hour:02}:00", pulocationid=zone)
        for zone, hour in enumerate(hours)
    ]
    result_df = cluster_zones(silver(spark, FHVHV, rows), min_trips=1)
    expected = [(zone, cluster, 0) for zone, cluster in enumerate(clusters)]
    assert (
        values(result_df, "pulocationid", "cluster_id", "centre_distance") == expected
    )


def test_forecast_error_is_within_tolerance(spark, awkward_dir, rides):
    result = (
        queries.zone_demand_forecast(spark, awkward_dir)
        .toPandas()
        .set_index(["pulocationid", "forecast_date"])
    )
    zones = rides[rides.pickup_datetime < "2025-03-01"].pulocationid.unique()
    zone_date_index = pd.MultiIndex.from_product(
        [zones, [date(2025, 3, day) for day in range(1, 29)]]
    )
    observed_counts = (
        rides.groupby(["pulocationid", rides.pickup_datetime.dt.date])
        .size()
        .reindex(zone_date_index, fill_value=0)
    )
    assert result.actual_trips.to_dict() == observed_counts.to_dict()

    tolerance = 0.15 * result.actual_trips + np.sqrt(
        result.groupby("pulocationid").actual_trips.transform("mean")
    )
    assert result.forecast_trips.between(0, 1e6).all()
    assert (
        result.actual_trips - result.forecast_trips
    ).abs().sum() < 0.8 * tolerance.sum()
    assert result.forecast_trips.sum() == pytest.approx(
        result.actual_trips.sum(), rel=0.1
    )


def test_forecasts_do_not_leak_future_trips(spark):
    days = ["2009-01-01", "2025-02-15", "2025-02-22", "2025-03-01", "2025-03-02"]
    trips_df = silver(
        spark, FHVHV, [make_trip(FHVHV, day, pulocationid=int(day[:4])) for day in days]
    )
    with_future_df = forecast_pickups(trips_df, date(2025, 3, 1))
    without_future_df = forecast_pickups(
        trips_df.where("pickup_datetime < '2025-03-01'"), date(2025, 3, 1)
    )
    assert_same_rows(
        with_future_df.drop("actual_trips"), without_future_df.drop("actual_trips")
    )
    above_threshold_df = with_future_df.where("forecast_trips > 0.001")
    forecasts = values(
        above_threshold_df, "pulocationid", "day(forecast_date)", "forecast_trips"
    )
    assert forecasts == [
        (2025, day, pytest.approx(1, abs=1e-4)) for day in (1, 6, 8, 13, 15, 20, 22, 27)
    ]


def test_forecasts_use_full_history_weighted_by_recency(spark):
    saturdays = {1: "2024-06-01", 2: "2024-12-07", 3: "2025-02-22"}
    trips_df = silver(
        spark,
        FHVHV,
        [make_trip(FHVHV, day, pulocationid=zone) for zone, day in saturdays.items()],
    )
    forecast_df = forecast_pickups(trips_df, date(2025, 3, 1), days=1)
    oldest, older, recent = (
        trips for _, trips in values(forecast_df, "pulocationid", "forecast_trips")
    )
    assert 0 < oldest < older < recent and oldest + older + recent == pytest.approx(1)


def test_injected_anomalies_are_flagged_with_expected_signal(spark):
    normal_trips = [
        make_trip(
            YELLOW,
            seconds=600 + n,
            trip_distance=2.5 + n / 500,
            fare_amount=10 + n / 50,
        )
        for n in range(60)
    ]
    anomalous_trips = [
        make_trip(YELLOW, vendorid=91, trip_distance=40.0),
        make_trip(YELLOW, vendorid=92, seconds=20000),
        make_trip(YELLOW, vendorid=93, fare_amount=300.0),
    ]
    unscorable_trip = make_trip(
        YELLOW, None, vendorid=94, trip_distance=None, fare_amount=-np.inf
    )
    scored_df = materialise(
        score_trips(
            {
                YELLOW: silver(
                    spark, YELLOW, [*normal_trips, *anomalous_trips, unscorable_trip]
                )
            }
        )
    )
    assert scored_df.count() == 64
    assert values(
        scored_df.where("flagged OR vendorid > 90"),
        "vendorid",
        "flagged",
        "main_signal",
    ) == [
        (91, True, "distance_for_route"),
        (92, True, "duration_for_hour"),
        (93, True, "fare_for_tariff"),
        (94, False, None),
    ]


def test_scorable_trips_have_finite_scores_and_low_flag_rate(
    spark, awkward_dir, awkward_db
):
    result = queries.trip_anomaly_scores(spark, awkward_dir).toPandas()
    metered_trips = awkward_db.sql(
        f"SELECT feed, trip_id FROM ({ALL_TRIPS}) WHERE feed IN ('yellow', 'green')"
    )
    assert sorted(zip(result.feed, result.trip_id)) == sorted(metered_trips.fetchall())
    assert (np.isfinite(result.anomaly_score) == result.trip_distance.notna()).all()
    assert (result.distance_for_route.notna() == result.trip_distance.notna()).all()
    assert 0 < result.flagged.mean() < 0.03


def test_outliers_on_unseen_routes_are_flagged_in_sample_data(spark, sample_dir):
    speed_outlier = make_trip(
        YELLOW,
        seconds=60,
        trip_distance=95.0,
        fare_amount=499.0,
        pulocationid=901,
        dolocationid=902,
    )
    fare_outlier = speed_outlier | {"trip_distance": 0.3, "pulocationid": 903}
    bronze_df = (
        BronzeExport(spark, sample_dir)
        .bronze(YELLOW)
        .union(bronze(spark, YELLOW, speed_outlier, fare_outlier))
    )
    scored_df = score_trips({YELLOW: clean(bronze_df, YELLOW)}).where(
        "dolocationid = 902"
    )
    assert values(scored_df, "pulocationid", "flagged", "main_signal") == [
        (901, True, "duration_for_hour"),
        (903, True, "fare_for_tariff"),
    ]
