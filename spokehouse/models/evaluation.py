"""Held-out evaluation of a model against a naive baseline."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """Predictions and error metrics on the test set. The errors are ``None`` if the test set is empty."""

    predictions: DataFrame
    metric: str
    model_error: float | None
    baseline_error: float | None


def backtest(
    predictions: DataFrame, pred_col: str, metric: str, loss: Callable[[Column], Column]
) -> BacktestResult:
    """Compute the mean ``loss`` of ``pred_col`` and of the ``baseline`` column.

    Both are logged at WARNING so they appear by default, since predictions should not be used without them.
    """
    model_error, baseline_error = predictions.agg(
        avg(loss(col(pred_col))), avg(loss(col("baseline")))
    ).first()
    log.warning(
        "%s: %s for the model, %s for the baseline", metric, model_error, baseline_error
    )
    return BacktestResult(predictions, metric, model_error, baseline_error)
