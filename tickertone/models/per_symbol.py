"""Training and scoring of one direction model per instrument."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import asdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.functions.numeric import sigmoid
from tickertone.models.boosting import VALIDATION_SETTINGS, BoostingSettings
from tickertone.models.fitting import FitSpec, fit_models
from tickertone.models.small_fits import fit_arrays
from tickertone.models.store import read_model_metadata, read_nodes, save_nodes
from tickertone.models.ties import tie_breaking_weight
from tickertone.models.trees import (
    TreeModel,
    feature_arrays,
    feature_columns,
    with_prediction_columns,
)
from tickertone.operators.series import DAILY
from tickertone.operators.skew import SALT, KeySalter, join_skewed
from tickertone.schemas import FEATURES, TREE_NODES, to_ddl, require_columns
from tickertone.sources.tables import create_local_dataframe
from tickertone.sources.workspace import staged

TASK_ROWS = 250_000
"""Maximum number of rows of one instrument (about 20 MB) processed by a single task."""

_MAX_CONCURRENT_FITS = 16
_SYMBOL_NODES_SCHEMA = {"symbol": "string", **TREE_NODES}


def with_holdout(df: DataFrame, num_parts: int = 6) -> DataFrame:
    """Flag the latest ``1 / num_parts`` of each instrument's dates as ``is_test`` and add its ``train_rows`` count.

    Instruments with fewer than ``num_parts`` dates are dropped.
    """
    daily_counts_df = df.groupBy(*DAILY.columns).count()
    series_window = DAILY.backwards.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_holdout = F.row_number().over(DAILY.backwards) * num_parts <= F.count("*").over(
        series_window
    )
    splits_df = (
        daily_counts_df.withColumn("held_out", is_holdout)
        .groupBy("symbol")
        .agg(
            F.min(F.when(F.col("held_out"), F.col("trade_date"))).alias("test_start"),
            F.sum(F.when(~F.col("held_out"), F.col("count"))).alias("train_rows"),
        )
        .where(F.isnotnull("test_start"))
    )
    flagged_df = join_skewed(df, splits_df, ["symbol"]).withColumn(
        "is_test", F.col("trade_date") >= F.col("test_start")
    )
    return flagged_df.drop("test_start")


def fit_per_symbol(
    labelled_df: DataFrame,
    path: str,
    settings: BoostingSettings = VALIDATION_SETTINGS,
    features: Sequence[str] = FEATURES,
    task_rows: int = TASK_ROWS,
) -> None:
    """Fit and save one model per instrument, to be loaded with ``load_model(spark, path, symbol)``.

    Instruments are fitted in parallel, each within a single task. Those with more than ``task_rows`` rows use
    distributed training instead, where Spark ML runs the same algorithm on the same bins. Both paths break ties
    between splits the same way, so ``task_rows`` does not affect the fitted models.
    """
    require_columns(labelled_df, ["symbol", "label", *features], "training rows")
    spark = labelled_df.sparkSession
    train_df = labelled_df.select(*feature_columns(features), "symbol", "label")
    train_df = train_df.withColumn(
        "_weight", tie_breaking_weight(features, settings.seed)
    )
    large_symbols = sorted(
        symbol for (symbol,) in KeySalter(train_df, ["symbol"], task_rows).hot_keys
    )
    node_schema = to_arrow_schema(StructType.fromDDL(to_ddl(_SYMBOL_NODES_SCHEMA)))

    def fit_group(group: pa.Table) -> pa.Table:
        labels = group["label"].to_numpy()
        weights = group["_weight"].to_numpy()
        nodes = fit_arrays(
            feature_arrays(features, group.columns), labels, settings, weights
        ).node_rows()
        return pa.table(
            [pa.repeat(group["symbol"][0], len(nodes)), *zip(*nodes)],
            schema=node_schema,
        )

    small_symbols_df = (
        train_df.where(~F.col("symbol").isin(large_symbols))
        if large_symbols
        else train_df
    )
    # Fitting is expensive relative to its input size, so set the partition count to prevent AQE from coalescing.
    num_partitions = max(
        4 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    node_dfs = [
        small_symbols_df.repartition(num_partitions, "symbol")
        .groupBy("symbol")
        .applyInArrow(fit_group, to_ddl(_SYMBOL_NODES_SCHEMA))
    ]
    with ExitStack() as stack:
        for start in range(0, len(large_symbols), _MAX_CONCURRENT_FITS):
            symbols = large_symbols[start : start + _MAX_CONCURRENT_FITS]
            specs = [
                FitSpec(
                    settings,
                    features,
                    F.col("symbol") == symbol,
                    tie_weight=F.col("_weight"),
                )
                for symbol in symbols
            ]
            with staged(train_df.where(F.col("symbol").isin(symbols))) as batch_df:
                models = fit_models(batch_df, specs)
            nodes = [
                (symbol, *node)
                for symbol, model in zip(symbols, models)
                for node in model.node_rows()
            ]
            node_dfs.append(
                stack.enter_context(
                    staged(create_local_dataframe(spark, nodes, _SYMBOL_NODES_SCHEMA))
                )
            )
        save_nodes(
            reduce(DataFrame.unionByName, node_dfs), features, asdict(settings), path
        )


def with_per_symbol_predictions(
    df: DataFrame, path: str, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Score each row with its instrument's saved model. If there is none, ``pred_prob`` and ``pred_label`` are null.

    The model count grows with the number of instruments, so models are cogrouped with their rows, not broadcast.
    Rows of large instruments are salted, and their models are replicated for every salt value.
    """
    nodes_df = read_nodes(df.sparkSession, path)
    features, _ = read_model_metadata(nodes_df)
    require_columns(df, ["symbol", *features], "feature table")
    salter = KeySalter(df, ["symbol"], task_rows)
    salted_df = salter.deal(df)
    replicated_nodes_df = salter.copy(nodes_df)
    schema = StructType(list(salted_df.schema)).add("_margin", "double")
    arrow_schema = to_arrow_schema(schema)

    def score_group(group: pa.Table, model_nodes: pa.Table) -> pa.Table:
        margins = pa.nulls(group.num_rows, pa.float64())
        if group.num_rows and model_nodes.num_rows:
            node_rows = zip(
                *(model_nodes[name].to_numpy().tolist() for name in TREE_NODES)
            )
            values = feature_arrays(features, group.select(features).columns)
            margins = pa.array(
                TreeModel.from_node_rows(features, node_rows).margins(values)
            )
        # Spark may send strings with 64-bit offsets (large_string), but only accepts 32-bit offsets in the result.
        return group.append_column("_margin", margins).cast(arrow_schema)

    scored_df = (
        salted_df.groupBy("symbol", SALT)
        .cogroup(replicated_nodes_df.groupBy("symbol", SALT))
        .applyInArrow(score_group, schema)
    )
    return with_prediction_columns(scored_df, sigmoid(F.col("_margin"))).drop(
        SALT, "_margin"
    )
