"""Jobs that backtest a prediction file. ``keys`` identify a series and default to ``symbol``, if the file has it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs.inputs import read_predictions
from tickertone.operators.backtest import equity_curves, compute_final_equity
from tickertone.operators.latest import get_latest_rows
from tickertone.operators.series import Series


def backtest_file(
    spark: SparkSession,
    prediction_path: str,
    keys: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute daily equity curves for the long-or-flat strategy and buy-and-hold, retaining the ``keep`` columns."""
    return equity_curves(
        *_read_latest_signals(spark, prediction_path, keys, keep)
    ).drop("row_id", "day_return")


def backtest_file_totals(
    spark: SparkSession, prediction_path: str, keys: Sequence[str] | None = None
) -> DataFrame:
    """Compute the final equity of the strategy and of buy-and-hold."""
    return compute_final_equity(*_read_latest_signals(spark, prediction_path, keys))


def _read_latest_signals(
    spark: SparkSession, path: str, keys: Sequence[str] | None, keep: Sequence[str] = ()
) -> tuple[DataFrame, Series]:
    predictions = read_predictions(spark, path, [*(keys or ()), *keep])
    if keys is None:
        keys = ["symbol"] if "symbol" in predictions.columns else []
    series = Series(tuple(keys), "trade_date")
    predictions = predictions.select(
        "row_id", *series.columns, "day_return", "pred_label", *keep
    )
    return get_latest_rows(predictions, series.columns, "row_id"), series
