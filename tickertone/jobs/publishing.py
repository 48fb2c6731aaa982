"""Jobs that publish predictions together with their backtest, so that the two are always consistent."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.jobs.inputs import read_predictions
from tickertone.operators.backtest import compute_final_equity
from tickertone.operators.latest import get_latest_rows
from tickertone.operators.series import DAILY_BY_MODEL, Series
from tickertone.schemas import require_columns
from tickertone.sources.outputs import require_no_path_overlap
from tickertone.sources.releases import ReleaseStore

PREDICTIONS, BACKTEST = "predictions", "backtest"


def publish_predictions(predictions: DataFrame, store: ReleaseStore) -> int:
    """Publish the latest prediction per series and day with the resulting final equity; return the release number.

    Series are keyed by ``model_name`` and ``symbol``, where present. The backtest reads the stored
    predictions, so it matches them even if the input changes during the run.
    """
    series = get_prediction_series(predictions)
    draft = store.draft()
    draft_predictions = draft.write(
        PREDICTIONS, get_latest_rows(predictions, series.columns, "row_id")
    )
    draft.write(BACKTEST, compute_final_equity(draft_predictions, series))
    return draft.publish()


def publish_file(spark: SparkSession, prediction_path: str, store_path: str) -> int:
    """Run ``publish_predictions`` on a prediction file, creating the release store if needed."""
    require_no_path_overlap(spark, store_path, prediction_path)
    return publish_predictions(
        read_predictions(spark, prediction_path), ReleaseStore(spark, store_path)
    )


def build_release_report(store: ReleaseStore) -> DataFrame:
    """Report prediction counts and final equity, if any, per release and series, and flag the current release."""
    current_release_no = store.read().number

    def summarize_release(release_no: int) -> DataFrame:
        release = store.read(release_no)
        predictions = release[PREDICTIONS]
        keys = ["release_no", *_get_series_keys(release[BACKTEST])]
        counts = (
            predictions.withColumn("release_no", F.lit(release_no))
            .groupBy(keys)
            .agg(
                F.count("*").alias("prediction_count"),
                F.count_if(F.col("pred_label") == 1).alias("up_calls"),
                F.max("row_id").alias("last_row_id"),
            )
        )
        final_equity = (
            release[BACKTEST]
            .withColumn("release_no", F.lit(release_no))
            .select(*keys, "strat_final", "bh_final")
        )
        return counts.join(final_equity, keys, "left").withColumn(
            "is_current", F.lit(release_no == current_release_no)
        )

    return reduce(DataFrame.unionByName, map(summarize_release, store.numbers()))


def get_prediction_series(predictions: DataFrame) -> Series:
    """Check that the predictions have the columns required for publishing, and return their series definition."""
    require_columns(
        predictions, ["row_id", "trade_date", "day_return", "pred_label"], "predictions"
    )
    return Series(tuple(_get_series_keys(predictions)), "trade_date")


def _get_series_keys(df: DataFrame) -> list[str]:
    return [key for key in DAILY_BY_MODEL.keys if key in df.columns]
