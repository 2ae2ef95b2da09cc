"""Predict the duration and tip probability of app-platform rides from historical rides.

Both models are linear and use feature hashing, so zones or licences unseen in training need no
special handling. Rides with identical features are pre-aggregated into one weighted row, so the
optimiser iterates over these rows instead of over all rides.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tripflow.feeds import FHVHV
from tripflow.feeds.app_platform import MAX_SECONDS
from tripflow.functions.expressions import literal, named_columns
from tripflow.functions.times import parse_duration, to_utc_ntz
from tripflow.session import materialise

logger = logging.getLogger(__name__)

_HASH_BUCKETS = 1 << 14

# A fit converges when the relative change in loss or gradient is below this. Reaching the iteration limit is a failure.
TOLERANCE = 1e-6
SAFETY_LIMIT = 5000


@dataclass(frozen=True)
class FeatureSpec:
    """A model's features as named SQL expressions. ``penalty`` is the L2 regularisation strength, in equivalent rides."""

    numbers: Mapping[str, str]
    categories: Mapping[str, str]
    penalty: float

    @property
    def names(self) -> list[str]:
        return [*self.numbers, *self.categories]

    def split(self, rides: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
        """Add the feature columns and split into a training set (before ``cutoff``) and a test set."""
        string_exprs = {
            name: f"string({expr})" for name, expr in self.categories.items()
        }
        features_df = rides.select("*", *named_columns(**self.numbers, **string_exprs))
        is_before_cutoff = f"{FHVHV.pickup} < {to_utc_ntz(literal(cutoff))}"
        return features_df.filter(is_before_cutoff), features_df.filter(
            f"NOT {is_before_cutoff}"
        )

    def fit(
        self, estimator: LinearRegression | LogisticRegression, weighted_df: DataFrame
    ) -> PipelineModel | None:
        """Fit on rows of features, ``label`` and ``weight``. Return ``None`` for empty input; raise on non-convergence."""
        weighted_df = materialise(weighted_df)
        ride_count = weighted_df.selectExpr("sum(weight)").first()[0]
        if not ride_count:
            return None
        hasher = FeatureHasher(
            inputCols=list(self.categories),
            outputCol="hashed",
            numFeatures=_HASH_BUCKETS,
        )
        assembler = VectorAssembler(
            inputCols=[*self.numbers, "hashed"], outputCol="features"
        )
        estimator.setParams(
            regParam=self.penalty / ride_count,
            standardization=False,
            tol=TOLERANCE,
            maxIter=SAFETY_LIMIT,
        )
        model = Pipeline(
            stages=[hasher, assembler, estimator.setWeightCol("weight")]
        ).fit(weighted_df)
        iterations = model.stages[-1].summary.totalIterations
        if iterations >= SAFETY_LIMIT:
            raise ArithmeticError(
                f"The fit has not converged after {iterations} steps."
            )
        logger.info("The fit converged in %d steps", iterations)
        return model


def _round_to_step(expr: str, step: float) -> str:
    return f"(rint({expr} / {step}D) * {step}D)"


_LOG_DISTANCE = _round_to_step("ln(trip_miles + 0.1D)", 0.05)

# Use only features that are available at booking time.
DURATION_FEATURES = FeatureSpec(
    numbers={"length": _LOG_DISTANCE, "length_squared": f"pow({_LOG_DISTANCE}, 2)"},
    categories={
        "hour": "hour(pickup_datetime)",
        "origin": "pulocationid",
        "destination": "dolocationid",
        "licence": "hvfhs_license_num",
    },
    penalty=10,
)
TIP_FEATURES = FeatureSpec(
    numbers={"price": _round_to_step("ln(base_passenger_fare + 1)", 0.2)},
    categories={
        "origin": "pulocationid",
        "licence": "hvfhs_license_num",
        "part_of_day": "hour(pickup_datetime) DIV 6",
        "pooled": "shared_request_flag = 'Y'",
        "airport": "airport_fee > 0",
    },
    penalty=4,
)


def predict_durations(rides: DataFrame, cutoff: datetime) -> DataFrame:
    """Return actual and predicted seconds for rides from ``cutoff`` onwards; empty if there is no training data.

    The model is fitted on log duration, so it predicts the geometric rather than the arithmetic mean.
    """
    seconds = parse_duration("trip_duration")
    output_cols = (FHVHV.id_column, f"{seconds} AS actual_seconds")
    train_df, test_df = DURATION_FEATURES.split(rides, cutoff)
    weighted_df = train_df.groupBy(*DURATION_FEATURES.names).agg(
        *named_columns(label=f"avg(ln({seconds}))", weight="count(*)")
    )
    model = DURATION_FEATURES.fit(LinearRegression(solver="l-bfgs"), weighted_df)
    if model is None:
        return test_df.limit(0).selectExpr(*output_cols, "0D AS predicted_seconds")
    clamped_seconds = f"least(greatest(exp(prediction), 1D), {MAX_SECONDS}D)"
    return model.transform(test_df).selectExpr(
        *output_cols, f"{clamped_seconds} AS predicted_seconds"
    )


def predict_tips(rides: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the tip outcome and probability for rides from ``cutoff`` onwards; empty if there is no training data."""
    output_cols = (FHVHV.id_column, "tips > 0 AS tipped")
    train_df, test_df = TIP_FEATURES.split(rides, cutoff)
    weighted_df = train_df.groupBy(
        *TIP_FEATURES.names, *named_columns(label="double(tips > 0)")
    ).agg(*named_columns(weight="count(*)"))
    model = TIP_FEATURES.fit(LogisticRegression(family="binomial"), weighted_df)
    if model is None:
        return test_df.limit(0).selectExpr(*output_cols, "0D AS tip_probability")
    scored = model.transform(test_df).withColumn(
        "chances", vector_to_array("probability")
    )
    return scored.selectExpr(*output_cols, "chances[1] AS tip_probability")
