"""Streaming jobs for signal generation and model performance monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.dates import week_start
from tickertone.models.trees import TreeModel, with_predictions
from tickertone.operators.latest import get_latest_rows
from tickertone.operators.metrics import is_correct
from tickertone.operators.sentiment import Scorer
from tickertone.operators.series import DAILY, DAILY_BY_MODEL
from tickertone.schemas import PREDICTION, SCORED_ROWS, SYMBOL_DAY
from tickertone.sources.stored_tables import VISIBLE_COLUMN, AppendTable, KeyedTable
from tickertone.streaming.features import FeatureChanges
from tickertone.streaming.job import StreamJob

# Floating-point sums vary slightly with arrival order. Round features so this does not affect tree split decisions.
FEATURE_DECIMALS = 8

LATEST_SIGNALS = {
    "symbol": "string",
    "row_id": "bigint",
    "trade_date": "date",
    **PREDICTION,
    "scored_rows": "bigint",
    "up_rows": "bigint",
}
SIGNALS = {
    **SYMBOL_DAY,
    "headline_count": "bigint",
    "label": "int",
    "close_price": "double",
    **PREDICTION,
}
CURRENT_PREDICTIONS = {
    "model_name": "string",
    **SYMBOL_DAY,
    "row_id": "bigint",
    "label": "int",
    **PREDICTION,
}
WEEKLY_METRICS = {
    "model_name": "string",
    "week_start": "date",
    "row_count": "bigint",
    "up_calls": "bigint",
    "prob_sum": "double",
    "labelled_count": "bigint",
    "right_count": "bigint",
}


class FeatureScoring(StreamJob):
    """Scores a stream of ``feature_rows``, appends every prediction, and upserts each instrument's latest signal."""

    def __init__(self, spark: SparkSession, base_path: str, model: TreeModel):
        super().__init__(spark, base_path)
        self.predictions = AppendTable(spark, f"{base_path}/predictions", SCORED_ROWS)
        self.latest = KeyedTable(
            spark, f"{base_path}/latest_signals", LATEST_SIGNALS, ["symbol"]
        )
        self._model = model

    def apply(self, batch_df: DataFrame, version: int) -> DataFrame:
        scored_df = self.predictions.write(
            with_predictions(batch_df, self._model), version
        )
        with_counts_df = scored_df.withColumns(
            {"scored_rows": F.lit(1), "up_rows": F.col("pred_label")}
        )
        existing_df = self.latest.lookup(scored_df.select("symbol"), version)
        merged_df = (
            with_counts_df.select(*LATEST_SIGNALS)
            .union(existing_df.select(*LATEST_SIGNALS))
            .groupBy("symbol")
            .agg(
                F.max(F.struct("trade_date", "row_id", *PREDICTION)).alias("newest"),
                F.sum("scored_rows").alias("scored_rows"),
                F.sum("up_rows").alias("up_rows"),
            )
        )
        return self.latest.write(merged_df.select("*", "newest.*"), version)

    def result(self) -> DataFrame:
        return self.latest.read()


class LiveSignals(StreamJob):
    """Maintains the model's signal per instrument and day from the union of ``news_days`` and ``price_bars`` streams.

    News and prices may arrive in any order. Each day updated by either stream is looked up in both inputs and
    rescored. Its signal is retracted if the price bar is now missing an indicator.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, scorer: Scorer, model: TreeModel
    ):
        super().__init__(spark, base_path)
        self.signals = KeyedTable(
            spark, f"{base_path}/signals", SIGNALS, DAILY.columns, "trade_date"
        )
        self._changes = FeatureChanges(spark, base_path, scorer)
        self._model = model

    def apply(self, df: DataFrame, version: int) -> DataFrame:
        features_df = self._changes.apply(
            df.filter(F.isnotnull("row_id")), df.filter(F.isnotnull("bar_id")), version
        )
        rounded_df = features_df.withColumns(
            {name: F.round(name, FEATURE_DECIMALS) for name in self._model.features}
        )
        return self.signals.write(with_predictions(rounded_df, self._model), version)

    def result(self) -> DataFrame:
        return self.signals.read()


class ModelMonitor(StreamJob):
    """Tracks each model's weekly accuracy and bias towards Up predictions from a stream of ``prediction_rows``.

    Weekly aggregates are updated incrementally by adding a batch's upserted rows and subtracting those they replace.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        keys = DAILY_BY_MODEL.columns
        self._current = KeyedTable(
            spark, f"{base_path}/predictions", CURRENT_PREDICTIONS, keys, "trade_date"
        )
        self.weeks = KeyedTable(
            spark,
            f"{base_path}/weeks",
            WEEKLY_METRICS,
            ["model_name", "week_start"],
            "week_start",
        )

    def apply(self, batch_df: DataFrame, version: int) -> DataFrame:
        keys = self._current.keys
        upserted_df = self._current.write_newer(
            get_latest_rows(batch_df, keys, "row_id"), "row_id", version
        )
        replaced_df = self._current.lookup(upserted_df.select(*keys), version)
        increments_df = self._tallies(upserted_df, 1)
        existing_df = self.weeks.lookup(
            increments_df.select(*self.weeks.keys), version
        ).drop(VISIBLE_COLUMN)
        sum_exprs = [
            F.sum(name).alias(name)
            for name in WEEKLY_METRICS
            if name not in self.weeks.keys
        ]
        combined_df = increments_df.unionByName(
            self._tallies(replaced_df, -1)
        ).unionByName(existing_df)
        return self.weeks.write(
            combined_df.groupBy(*self.weeks.keys).agg(*sum_exprs), version
        )

    def result(self) -> DataFrame:
        return self.weeks.read().select(
            *self.weeks.keys,
            "row_count",
            "up_calls",
            F.try_divide("prob_sum", "row_count").alias("mean_prob"),
            "labelled_count",
            "right_count",
            F.try_divide("right_count", "labelled_count").alias("accuracy"),
        )

    @staticmethod
    def _tallies(predictions_df: DataFrame, sign: int) -> DataFrame:
        def signed_count_if(condition):
            return F.when(condition, sign).otherwise(0)

        return predictions_df.select(
            "model_name",
            week_start("trade_date").alias("week_start"),
            F.lit(sign).alias("row_count"),
            signed_count_if(F.col("pred_label") == 1).alias("up_calls"),
            (F.col("pred_prob") * sign).alias("prob_sum"),
            signed_count_if(F.col("label").isin(0, 1)).alias("labelled_count"),
            signed_count_if(is_correct()).alias("right_count"),
        )
