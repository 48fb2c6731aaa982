"""Queries that backtest trading signals."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs.backtesting import backtest_file, backtest_file_totals
from tickertone.jobs.scoring import score_file
from tickertone.operators import backtest
from tickertone.operators.series import DAILY_BY_MODEL
from tickertone.plans.indicators import technical_indicators
from tickertone.plans.inputs import read_current_predictions, export_csv
from tickertone.sources.tables import table_path
from tickertone.sources.workspace import new_staging_path


def backtest_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily equity curves for the long-or-flat strategy and buy-and-hold from prediction files."""
    predictions_path = export_csv(
        spark, data_dir, "prediction_rows", new_staging_path(spark, "prediction-export")
    )
    return backtest_file(spark, predictions_path, DAILY_BY_MODEL.keys)


def backtest_final_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final equity of the strategy and buy-and-hold per model and instrument."""
    return backtest.compute_final_equity(
        read_current_predictions(spark, data_dir), DAILY_BY_MODEL
    )


def score_and_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job with the saved model, then backtest its output files per instrument."""
    predictions_path = new_staging_path(spark, "predictions")
    score_file(
        spark,
        table_path(data_dir, "saved_trees"),
        table_path(data_dir, "feature_rows"),
        predictions_path,
    )
    return backtest_file_totals(spark, predictions_path)


def backtest_threshold_cost_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final equity for entry thresholds of 50, 55 and 60% and costs of 0, 5 and 20 bps per position change."""
    predictions = read_current_predictions(spark, data_dir)
    return backtest.threshold_cost_grid(
        predictions,
        DAILY_BY_MODEL,
        threshold_percents=(50, 55, 60),
        costs_bps=(0, 5, 20),
    )


def backtest_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, Sharpe ratio and maximum drawdown for the strategy and buy-and-hold."""
    return backtest.compute_risk_summary(
        read_current_predictions(spark, data_dir), DAILY_BY_MODEL
    )


def backtest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each backtest's trades and their results. A trade is a run of consecutive long periods."""
    return backtest.extract_trades(
        read_current_predictions(spark, data_dir), DAILY_BY_MODEL
    )


def top_k_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a portfolio of each model's five most confident Up predictions per day against an equal-weight benchmark."""
    return backtest.backtest_top_k_portfolio(
        read_current_predictions(spark, data_dir), ["model_name"], size=5
    )


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a price-only, rule-based baseline that is long while the EMA is above the SMA."""
    return backtest.backtest_ma_crossover(technical_indicators(spark, data_dir))
