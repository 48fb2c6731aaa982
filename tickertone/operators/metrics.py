"""Evaluation metrics for predictions. Every input row must have a ``label`` of 0 (Down) or 1 (Up)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.aggregates import fraction_where
from tickertone.functions.numeric import log_loss, divide_or_zero
from tickertone.operators.grids import fill_grid, explode_variants
from tickertone.operators.running_totals import with_running_totals

CLASS_NAMES = ("down", "up")
_CLASS_COUNTS = ("support", "predicted_down", "predicted_up")
_CLASS_RATES = ("precision", "recall", "f1")


def is_correct() -> Column:
    return F.col("pred_label") == F.col("label")


def is_up() -> Column:
    return F.col("label") == 1


def classification_report(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return four rows of metrics per group: ``down``, ``up`` and their ``macro`` and ``weighted`` averages.

    ``predicted_down`` and ``predicted_up`` on the class rows form the confusion matrix. Division by zero returns 0.
    """
    count_exprs = [
        F.count_if(
            (F.col("label") == true_label) & (F.col("pred_label") == pred_label)
        ).alias(f"{true_name}_as_{pred_name}")
        for true_label, true_name in enumerate(CLASS_NAMES)
        for pred_label, pred_name in enumerate(CLASS_NAMES)
    ]
    class_scores = (
        predictions.groupBy(*group_cols)
        .agg(*count_exprs)
        .withColumns({name: _class_scores(name) for name in CLASS_NAMES})
    )

    down, up = map(F.col, CLASS_NAMES)
    totals = {name: down[name] + up[name] for name in _CLASS_COUNTS}
    weighted = {
        name: divide_or_zero(
            down[name] * down["support"] + up[name] * up["support"], totals["support"]
        )
        for name in _CLASS_RATES
    }
    report = {
        **{
            class_name: {
                name: F.col(class_name)[name]
                for name in (*_CLASS_COUNTS, *_CLASS_RATES)
            }
            for class_name in CLASS_NAMES
        },
        "macro": totals | {name: (down[name] + up[name]) / 2 for name in _CLASS_RATES},
        "weighted": totals | weighted,
    }
    accuracy = divide_or_zero(
        F.col("down_as_down") + F.col("up_as_up"), totals["support"]
    )
    report_rows = [
        {"class_name": name, **scores, "accuracy": accuracy}
        for name, scores in report.items()
    ]
    return class_scores.select(*group_cols, explode_variants(report_rows))


def _class_scores(name: str) -> Column:
    pred_down = F.col(f"{name}_as_down")
    pred_up = F.col(f"{name}_as_up")
    correct = F.col(f"{name}_as_{name}")
    support = pred_down + pred_up
    predicted = F.col(f"down_as_{name}") + F.col(f"up_as_{name}")
    rates = (
        divide_or_zero(correct, predicted),
        divide_or_zero(correct, support),
        divide_or_zero(2 * correct, predicted + support),
    )
    values = (support, pred_down, pred_up, *rates)
    return F.struct(
        *[
            value.alias(field)
            for field, value in zip((*_CLASS_COUNTS, *_CLASS_RATES), values)
        ]
    )


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix as four rows per group, including cells with a zero count."""
    counts = predictions.groupBy(*group_cols, "label", "pred_label").agg(
        F.count("*").alias("row_count")
    )
    return fill_grid(
        counts, group_cols, {"label": (0, 1), "pred_label": (0, 1)}, "row_count"
    )


def errors_by_threshold(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, precision, recall and accuracy at each whole-percent threshold for predicting Up.

    Rows are pre-aggregated by the highest threshold they meet, so at most 101 rows per group are exploded.
    """
    probability = F.col("pred_prob")
    nearest_pct = F.floor(probability * 100 + 0.5)
    max_threshold = F.when(probability >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    label_counts = predictions.groupBy(*group_cols, max_threshold.alias("reached")).agg(
        F.count_if(is_up()).alias("ups"), F.count_if(~is_up()).alias("downs")
    )
    predicted_up = F.col("reached") >= F.col("threshold_pct")
    cells = {
        "true_up": (predicted_up, "ups"),
        "false_up": (predicted_up, "downs"),
        "true_down": (~predicted_up, "downs"),
        "false_down": (~predicted_up, "ups"),
    }
    true_up, false_up, true_down, false_down = map(F.col, cells)
    return (
        label_counts.withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
        )
        .groupBy(*group_cols, "threshold_pct")
        .agg(
            *[
                F.sum(F.when(condition, F.col(count_col)).otherwise(0)).alias(name)
                for name, (condition, count_col) in cells.items()
            ]
        )
        .withColumns(
            {
                "precision": divide_or_zero(true_up, true_up + false_up),
                "recall": divide_or_zero(true_up, true_up + false_down),
                "accuracy": divide_or_zero(
                    true_up + true_down, true_up + false_up + true_down + false_down
                ),
            }
        )
    )


def probability_scores(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute log loss, Brier score and exact ROC AUC. AUC is null if either class is absent.

    AUC uses a running count of Down rows over the distinct probabilities, which avoids pairwise row comparisons.
    """
    probability = F.col("pred_prob")
    up_count = F.col("ups")
    down_count = F.col("downs")
    label_counts = predictions.groupBy(*group_cols, probability).agg(
        F.count_if(is_up()).alias("ups"), F.count_if(~is_up()).alias("downs")
    )
    row_count = F.sum(up_count + down_count)
    losses = up_count * log_loss(F.lit(1), probability) + down_count * log_loss(
        F.lit(0), probability
    )
    squared_errors = up_count * (1 - probability) ** 2 + down_count * probability**2
    concordant_pairs = up_count * (F.col("downs_so_far") - down_count / 2)
    return (
        with_running_totals(
            label_counts, group_cols, ["pred_prob"], {"downs": down_count}
        )
        .groupBy(*group_cols)
        .agg(
            row_count.alias("row_count"),
            F.sum(up_count).alias("up_count"),
            (F.sum(losses) / row_count).alias("log_loss"),
            (F.sum(squared_errors) / row_count).alias("brier"),
            F.try_divide(
                F.sum(concordant_pairs),
                F.sum(up_count).cast("double") * F.sum(down_count),
            ).alias("auc"),
        )
    )


def calibration_bins(
    predictions: DataFrame, group_cols: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed Up rate per equal-width bin, including empty bins."""
    bin_no = F.least(F.floor(F.col("pred_prob") * num_bins), F.lit(num_bins - 1)).cast(
        "int"
    )
    bin_stats = predictions.groupBy(*group_cols, bin_no.alias("bin_no")).agg(
        F.count("*").alias("row_count"),
        F.avg("pred_prob").alias("mean_prob"),
        fraction_where(is_up()).alias("up_share"),
    )
    return fill_grid(bin_stats, group_cols, {"bin_no": range(num_bins)}, "row_count")


def accuracy_with_subtotals(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy by instrument and year with all subtotals, alongside an always-Up baseline."""
    base_counts = predictions.groupBy(
        *group_cols, "symbol", F.year("trade_date").alias("trade_year")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(is_correct()).alias("right"),
        F.count_if(is_up()).alias("ups"),
    )
    # Must be listed in grouping ID order.
    grains = {
        "symbol_year": ["symbol", "trade_year"],
        "symbol": ["symbol"],
        "year": ["trade_year"],
        "all": [],
    }
    totals = base_counts.groupingSets(
        [[*group_cols, *keys] for keys in grains.values()],
        *group_cols,
        "symbol",
        "trade_year",
    ).agg(
        F.get(F.lit(list(grains)), F.grouping_id().cast("int")).alias("grain"),
        F.sum("rows").alias("row_count"),
        F.sum("right").alias("right_count"),
        (F.sum("right") / F.sum("rows")).alias("accuracy"),
        (F.sum("ups") / F.sum("rows")).alias("always_up_accuracy"),
    )
    return totals.select(
        *group_cols,
        "grain",
        "symbol",
        "trade_year",
        "row_count",
        "right_count",
        "accuracy",
        "always_up_accuracy",
    )


def compare_model_pairs(
    predictions: DataFrame, sample_keys: Sequence[str]
) -> DataFrame:
    """Compute the contingency table and McNemar's statistic for each pair of models over their shared samples.

    Each sample must have at most one row per model. Samples are first counted by their pattern of correct and
    incorrect models, so model pairs are generated only for the few distinct patterns.
    """
    outcome = F.struct("model_name", is_correct().alias("right"))
    sample_patterns = predictions.groupBy(*sample_keys).agg(
        F.sort_array(F.collect_list(outcome)).alias("pattern")
    )
    pairs = (
        sample_patterns.groupBy("pattern")
        .count()
        .select("*", F.posexplode("pattern").alias("index", "a"))
        .withColumn(
            "b", F.explode(F.slice("pattern", F.col("index") + 2, F.size("pattern")))
        )
    )

    a, b = F.col("a.right"), F.col("b.right")
    cells = {
        "both_right": a & b,
        "only_a_right": a & ~b,
        "only_b_right": ~a & b,
        "both_wrong": ~a & ~b,
    }
    only_a = F.col("only_a_right")
    only_b = F.col("only_b_right")
    return (
        pairs.groupBy(
            F.col("a.model_name").alias("model_a"),
            F.col("b.model_name").alias("model_b"),
        )
        .agg(
            *[
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in cells.items()
            ]
        )
        .withColumn("mcnemar", F.try_divide((only_a - only_b) ** 2, only_a + only_b))
    )


def bootstrap_accuracy(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    num_resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute accuracy with a percentile bootstrap confidence interval, clustered by date.

    Whole dates are resampled because errors within a date tend to be correlated. Only one pair of counts per date
    is collected, which bounds the array size. Draws hash their index, so reruns and task retries give the same interval.
    """
    daily_counts = predictions.groupBy(*group_cols, "trade_date").agg(
        F.count("*").alias("rows"), F.count_if(is_correct()).alias("right")
    )
    totals = daily_counts.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("date_count"),
        (F.sum("right") / F.sum("rows")).alias("accuracy"),
        F.sort_array(F.collect_list(F.struct("trade_date", "rows", "right"))).alias(
            "days"
        ),
    )
    # Resampling is CPU-heavy for its input size, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = predictions.sparkSession.sparkContext.defaultParallelism
    summary_cols = [*group_cols, "row_count", "date_count", "accuracy"]
    sampled_day = F.get(
        "days",
        F.pmod(F.xxhash64(F.lit(seed), "resample", "draw"), "date_count").cast("int"),
    )
    accuracies = (
        totals.withColumn(
            "resample", F.explode(F.sequence(F.lit(1), F.lit(num_resamples)))
        )
        .repartition(num_partitions, *group_cols, "resample")
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "date_count")))
        .groupBy(*summary_cols, "resample")
        .agg(
            (F.sum(sampled_day["right"]) / F.sum(sampled_day["rows"])).alias(
                "resampled"
            )
        )
    )
    tail_prob = (1 - confidence_level) / 2
    return accuracies.groupBy(*summary_cols).agg(
        F.percentile("resampled", tail_prob).alias("lower_bound"),
        F.percentile("resampled", 1 - tail_prob).alias("upper_bound"),
    )
