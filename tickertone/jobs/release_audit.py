"""Write-audit-publish: new predictions are published only if their changes stay within the audit thresholds.

A run with truncated input or the wrong model completes without errors. Comparing its output with the current release
exposes the problem as missing days or flipped labels on predictions that were already published.
"""

from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.jobs.inputs import read_predictions
from tickertone.jobs.publishing import BACKTEST, PREDICTIONS, get_prediction_series
from tickertone.operators.backtest import compute_final_equity
from tickertone.operators.latest import get_latest_rows
from tickertone.operators.series import Series
from tickertone.schemas import PREDICTION, require_columns
from tickertone.sources.outputs import require_no_path_overlap
from tickertone.sources.releases import ReleaseStore

CHANGES_TABLE = "changes"
CHANGE_TYPES = ("added", "withdrawn", "flipped", "rescored", "unchanged")


@dataclass(frozen=True)
class AuditThresholds:
    """Maximum fractions of ``withdrawn`` or ``flipped`` published predictions, and of ``faulty`` new predictions."""

    withdrawn: float = 0.0
    flipped: float = 0.05
    faulty: float = 0.0

    def __post_init__(self):
        if not all(0 <= limit <= 1 for limit in asdict(self).values()):
            raise ValueError(f"limits are shares between 0 and 1: {self}")


class AuditResult(NamedTuple):
    """The change summary, one message per threshold violation, and the release number if the audit passed."""

    changes: DataFrame
    objections: list[str]
    number: int | None


def publish_audited(
    predictions: DataFrame,
    store: ReleaseStore,
    limits: AuditThresholds = AuditThresholds(),
) -> AuditResult:
    """Like ``publish_predictions``, but publish only if the draft passes the audit, and include a ``changes`` table.

    A rejected draft gets no release number and is never visible to readers. An audit is valid only against the release
    it read, so if another becomes current in the meantime, this raises ``ReleaseConflictError`` and is safe to retry.
    """
    require_columns(predictions, PREDICTION, "predictions")
    series = get_prediction_series(predictions)
    draft = store.draft()
    base_state = store.state()
    draft_predictions = draft.write(
        PREDICTIONS, get_latest_rows(predictions, series.columns, "row_id")
    )
    published = (
        store.read(base_state.current)[PREDICTIONS]
        if base_state.current
        else draft_predictions.limit(0)
    )
    if get_prediction_series(published) != series:
        raise ValueError(
            f"the published series are named by {get_prediction_series(published).keys}, not {series.keys}"
        )
    changes = draft.write(
        CHANGES_TABLE,
        summarize_prediction_changes(published, draft_predictions, series),
    )
    if violations := _objections(changes, limits):
        return AuditResult(changes, violations, None)
    draft.write(BACKTEST, compute_final_equity(draft_predictions, series))
    return AuditResult(changes, [], draft.publish(base_state))


def publish_file_audited(
    spark: SparkSession, prediction_path: str, store_path: str, limits: AuditThresholds
) -> int:
    """Run ``publish_audited`` on a prediction file. Return the release number, or raise an error listing the violations."""
    require_no_path_overlap(spark, store_path, prediction_path)
    audit = publish_audited(
        read_predictions(spark, prediction_path),
        ReleaseStore(spark, store_path),
        limits,
    )
    if audit.objections:
        raise ValueError(
            f"{prediction_path} was not published: {'; '.join(audit.objections)}"
        )
    return audit.number


def summarize_prediction_changes(
    old: DataFrame, new: DataFrame, series: Series
) -> DataFrame:
    """Count days per series for each of the ``CHANGE_TYPES``; ``first_restated`` is the earliest old day that changed.

    A day is ``flipped`` if its label differs, and ``rescored`` if only its probability does. ``faulty`` counts the new
    rows that lack a key, a label of 0 or 1, or a valid probability. Both tables have one row per series and day, and are
    shuffled on that composite key, so a large series does not cause skew. The join is null-safe.
    """

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.struct(*series.columns).alias("day"), F.struct(*PREDICTION).alias(alias)
        )

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "withdrawn")
        .when(F.expr("old.pred_label IS DISTINCT FROM new.pred_label"), "flipped")
        .when(F.expr("old.pred_prob IS DISTINCT FROM new.pred_prob"), "rescored")
        .otherwise("unchanged")
    )
    has_keys = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in series.columns))
    is_valid = (
        has_keys
        & F.col("new.pred_label").isin(0, 1)
        & F.col("new.pred_prob").between(0, 1)
    )
    return (
        prepare_join_side(old, "old")
        .join(prepare_join_side(new, "new"), "day", "full")
        .select("day.*", "new", change_type.alias("kind"))
        .groupBy(*series.keys)
        .agg(
            *[F.count_if(F.col("kind") == name).alias(name) for name in CHANGE_TYPES],
            F.count_if(F.isnotnull("new") & ~is_valid.eqNullSafe(True)).alias("faulty"),
            F.min(
                F.when(~F.col("kind").isin("added", "unchanged"), F.col(series.time))
            ).alias("first_restated"),
        )
    )


def _objections(changes: DataFrame, limits: AuditThresholds) -> list[str]:
    totals = (
        changes.agg(*[F.sum(name).alias(name) for name in (*CHANGE_TYPES, "faulty")])
        .fillna(0)
        .first()
    )
    row_count = sum(totals[name] for name in CHANGE_TYPES)
    denominators = {
        "withdrawn": row_count - totals.added,
        "flipped": row_count - totals.added,
        "faulty": row_count - totals.withdrawn,
    }
    return [
        f"{totals[name]:,} of {denominators[name]:,} predictions are {name}, over the limit of {100 * limit:g}%"
        for name, limit in asdict(limits).items()
        if totals[name] and totals[name] / denominators[name] > limit
    ]
