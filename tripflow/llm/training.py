"""Training utilities shared by the quality and toxicity classifiers: sampling and small-scale optimisation."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from tripflow.functions.expressions import named_columns
from tripflow.llm.corpus import select_binary_texts
from tripflow.llm.shingles import shingle_set
from tripflow.llm.workers import Columns, map_texts, get_texts
from tripflow.operators.dedup import keep_first

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

TOLERANCE = 1e-8
_MAX_ITERATIONS = 10_000
_SHINGLE_WORDS = 5


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` rows with columns ``example`` (a hash), ``label`` (0 or 1) and binary ``text``.

    ``labels`` has columns ``doc_id`` and ``label``. Rows with a null in either are ignored, and conflicting labels
    for an id resolve to 1. Texts with the same label and the same minimum or maximum shingle hash are deduplicated,
    so that large groups of duplicates or near-duplicates don't dominate training.
    """
    texts_df = select_binary_texts(documents)
    sampled_labels_df = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(*named_columns(label="int(any(int(label) != 0))"))
        .join(texts_df.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled_df = (
        texts_df.join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(*named_columns(text="max(text)"))
    )
    examples_df = map_texts(
        labelled_df,
        _with_min_max_shingles,
        "label int, text binary, least bigint, greatest bigint",
    )
    examples_df = examples_df.selectExpr("*", "xxhash64(text, label) AS example")
    for shingle_col in ("least", "greatest"):
        examples_df = keep_first(examples_df, [shingle_col, "label"], ["example"]).drop(
            shingle_col
        )
    return examples_df


def _with_min_max_shingles(batch: pa.RecordBatch) -> Columns:
    shingle_sets = [shingle_set(text, _SHINGLE_WORDS) for text in get_texts(batch)]
    min_hashes, max_hashes = (
        [shingles[i] if shingles.size else None for shingles in shingle_sets]
        for i in (0, -1)
    )
    return {
        "label": batch["label"],
        "text": batch["text"],
        "least": min_hashes,
        "greatest": max_hashes,
    }


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(objective: Objective, x0: np.ndarray) -> np.ndarray:
    """Return the minimiser of a smooth convex function, using BFGS with backtracking line search.

    ``objective`` returns the loss and its gradient. Iteration stops once the relative improvement in the loss
    is at most ``TOLERANCE``.
    """
    x, (loss, gradient) = x0, objective(x0)
    inverse_hessian = np.eye(len(x0))
    for _ in range(_MAX_ITERATIONS):
        step = -inverse_hessian @ gradient
        while (trial := objective(x + step))[
            0
        ] > loss + 1e-4 * gradient @ step and np.abs(step).max() > 1e-12:
            step /= 2
        improvement = loss - trial[0]
        gradient_delta = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if improvement <= TOLERANCE * max(abs(loss), 1):
            return x
        correction = np.eye(len(x0)) - np.outer(step, gradient_delta) / (
            step @ gradient_delta
        )
        inverse_hessian = correction @ inverse_hessian @ correction.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
    raise ArithmeticError(f"The fit has not converged after {_MAX_ITERATIONS} steps.")
