"""Fit gradient-boosted trees on a DataFrame of any size.

Each fit bins its own rows by exact quantiles. Small fits use Spark ML's ``GBTClassifier``; the rest are trained
together by ``large_fits`` with the same algorithm. Either way the rows stay on the executors, and the trees are then
converted to the node table used for all scoring.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.concurrency import run_concurrently
from tickertone.functions.numeric import finite
from tickertone.models.binning import Binning, compute_exact_bin_edges
from tickertone.models.boosting import (
    MIN_SPLIT_GAIN,
    BoostingSettings,
    FittedNode,
    to_model,
)
from tickertone.models.large_fits import DistributedFitSpec, fit_distributed
from tickertone.models.row_blocks import RowSet
from tickertone.models.ties import FittedTree, canonicalize_splits, compute_table_bounds
from tickertone.models.trees import ROOT, TreeModel
from tickertone.schemas import FEATURES, require_columns
from tickertone.sources.splits import WHOLE_FILE_SPLIT_BYTES, scan_with_fixed_splits
from tickertone.sources.workspace import scratch_folder

# Spark ML finds split thresholds from a sample of maxBins squared rows. Using the largest value whose square fits in an
# int makes it see every bin; histograms are sized by the bins actually found.
_MAX_BINS_FOR_NO_SAMPLING = 46_340
_TASK_ROWS_AT_SCALE = 4_000_000

SPARK_ML_ROWS = 65_536
"""Maximum row count for training with Spark ML, which has less startup overhead but a much higher per-row cost."""


class EarlyStopping(NamedTuple):
    """Stop at the first tree whose relative improvement in validation loss is below ``least_gain``.

    That tree is discarded. ``where`` selects the validation rows, which are excluded from training and from bin edges.
    """

    where: Column
    least_gain: float = 1e-5


@dataclass(frozen=True)
class FitSpec:
    """Specification of one model, trained on ``features`` of the rows matching ``where`` (all rows by default).

    If ``tie_weight`` is set, ties between splits are broken as described in ``models.ties``. ``weight`` is a positive
    sample weight for splits and leaf values; binning and the minimum leaf size still use unweighted row counts.
    """

    settings: BoostingSettings
    features: Sequence[str] = FEATURES
    where: Column | None = None
    early_stop: EarlyStopping | None = None
    tie_weight: Column | None = None
    weight: Column | None = None

    @property
    def membership(self) -> Column:
        row_filter = F.lit(True) if self.where is None else self.where
        return row_filter & ~self.validates

    @property
    def validates(self) -> Column:
        return (
            self.early_stop.where.eqNullSafe(True) if self.early_stop else F.lit(False)
        )

    @property
    def row_weight(self) -> Column | None:
        weights = [
            weight for weight in (self.weight, self.tie_weight) if weight is not None
        ]
        return reduce(operator.mul, weights) if weights else None


def fit_models(
    labelled_df: DataFrame, specs: Sequence[FitSpec], spark_ml_rows: int = SPARK_ML_ROWS
) -> list[TreeModel]:
    """Fit one model per spec on rows labelled 0 or 1. Each model uses only its own rows for binning and training.

    Apart from rounding, ``spark_ml_rows`` only affects how ties between splits are broken when ``tie_weight`` is unset.
    """
    spark, (binnings, row_counts) = labelled_df.sparkSession, zip(
        *plan_bins(labelled_df, specs)
    )

    def fit_small(idx: int) -> dict[int, list[FittedTree]]:
        return {
            idx: extract_fitted_trees(
                spark,
                fit_classifier(labelled_df, row_counts[idx], binnings[idx], specs[idx]),
            )
        }

    def fit_large(indices: Sequence[int]) -> dict[int, list[FittedTree]]:
        distributed_specs = [
            _to_distributed_fit(specs[idx], binnings[idx], row_counts[idx])
            for idx in indices
        ]
        return (
            dict(zip(indices, fit_distributed(labelled_df, distributed_specs)))
            if distributed_specs
            else {}
        )

    def build_model(
        spec: FitSpec, binning: Binning, trees: list[FittedTree]
    ) -> TreeModel:
        if spec.tie_weight is not None:
            trees = canonicalize_splits(
                trees,
                compute_table_bounds(
                    trees, labelled_df.filter(spec.membership), binning
                ),
            )
        return to_model(trees, binning, spec.settings)

    small_jobs = [
        partial(fit_small, idx)
        for idx, count in enumerate(row_counts)
        if count <= spark_ml_rows
    ]
    large_job = partial(
        fit_large,
        [idx for idx, count in enumerate(row_counts) if count > spark_ml_rows],
    )
    fitted = reduce(operator.or_, run_concurrently(spark, large_job, *small_jobs))
    return run_concurrently(
        spark,
        *[
            partial(build_model, spec, binnings[idx], fitted[idx])
            for idx, spec in enumerate(specs)
        ],
    )


def _to_distributed_fit(
    spec: FitSpec, binning: Binning, row_count: int
) -> DistributedFitSpec:
    row_set = RowSet(
        binning, row_count, spec.membership, spec.validates, spec.row_weight
    )
    return DistributedFitSpec(
        row_set, spec.settings, spec.early_stop.least_gain if spec.early_stop else None
    )


def plan_bins(
    labelled_df: DataFrame, specs: Sequence[FitSpec]
) -> list[tuple[Binning, int]]:
    """Compute the binning and training row count for each spec."""
    features = sorted({name for spec in specs for name in spec.features})
    require_columns(labelled_df, ["label", *features], "training rows")
    flags = {f"_in_{idx}": spec.membership for idx, spec in enumerate(specs)}
    finite_counts = [F.count(finite(name)).alias(name) for name in features]
    grouped_df = (
        labelled_df.withColumns(flags)
        .groupBy(*flags)
        .agg(F.count("*").alias("_rows"), *finite_counts)
    )
    exploded_df = grouped_df.select(
        "*", F.posexplode(F.array(*flags)).alias("_fit", "_in")
    ).filter("_in")
    counts = sorted(
        exploded_df.groupBy("_fit")
        .agg(*[F.sum(name).alias(name) for name in ("_rows", *features)])
        .collect()
    )
    if len(counts) < len(specs):
        raise ValueError("there are no labelled rows to learn from")

    plans = []
    subsets = [(spec.membership, spec.settings.bins) for spec in specs]
    for spec, spec_counts, edges in zip(
        specs, counts, compute_exact_bin_edges(labelled_df, features, subsets)
    ):
        nullable = [
            name for name in spec.features if spec_counts[name] < spec_counts["_rows"]
        ]
        plans.append(
            (
                Binning({name: edges[name] for name in spec.features}, nullable),
                spec_counts["_rows"],
            )
        )
    return plans


def fit_classifier(
    labelled_df: DataFrame, row_count: int, binning: Binning, spec: FitSpec
) -> GBTClassificationModel:
    """Fit a Spark ML ``GBTClassifier`` on the vector column ``bins``.

    Rows are hash-partitioned and sorted by value, and the partition count depends only on the row count. Per-task
    sums, including their rounding, are therefore independent of the input partitioning and the number of cores.
    """
    spark = labelled_df.sparkSession
    settings = spec.settings
    classifier = GBTClassifier(
        featuresCol="bins",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step_size(tree_no=2),
        maxBins=_MAX_BINS_FOR_NO_SAMPLING,
        minInstancesPerNode=settings.min_leaf_rows,
        minInfoGain=MIN_SPLIT_GAIN,
        seed=settings.seed,
    )
    columns = {
        "share": F.hash(*binning.features),
        "bins": binning.as_column(),
        "label": F.col("label"),
    }
    if spec.early_stop:
        columns["validates"] = spec.validates
        classifier.setParams(
            validationIndicatorCol="validates", validationTol=spec.early_stop.least_gain
        )
    if spec.row_weight is not None:
        columns["weight"] = spec.row_weight
        classifier.setWeightCol("weight")

    num_partitions = math.ceil(
        max(math.sqrt(row_count) / 128, row_count / _TASK_ROWS_AT_SCALE)
    )
    binned_df = labelled_df.filter(spec.membership | spec.validates).select(
        [col.alias(name) for name, col in columns.items()]
    )
    partitioned_df = (
        binned_df.repartition(num_partitions, "share")
        .sortWithinPartitions(*columns)
        .drop("share")
    )
    # Materialize the rows to truncate lineage; otherwise each of a fit's hundreds of jobs ships the full upstream plan.
    with scratch_folder(spark) as temp_dir:
        partitioned_df.write.parquet(f"{temp_dir}/rows")
        train_df = scan_with_fixed_splits(
            spark,
            WHOLE_FILE_SPLIT_BYTES,
            lambda session: session.read.schema(partitioned_df.schema).parquet(
                f"{temp_dir}/rows"
            ),
        )
        return classifier.fit(
            train_df.withColumn("bins", array_to_vector(F.col("bins")))
        )


def extract_fitted_trees(
    spark: SparkSession, classifier: GBTClassificationModel
) -> list[dict[int, FittedNode]]:
    """Extract a model's trees from its saved node data, in which parents are numbered before their children."""
    with scratch_folder(spark) as temp_dir:
        classifier.save(f"{temp_dir}/model")
        node_rows = (
            spark.read.parquet(f"{temp_dir}/model/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
    trees = defaultdict(dict)
    node_ids = defaultdict(lambda: ROOT)
    for node in sorted(node_rows, key=lambda node: (node.treeID, node.id)):
        node_id = node_ids[node.treeID, node.id]
        split = ()
        if node.leftChild >= 0:
            (
                node_ids[node.treeID, node.leftChild],
                node_ids[node.treeID, node.rightChild],
            ) = (2 * node_id, 2 * node_id + 1)
            split = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
        trees[node.treeID][node_id] = FittedNode(node.rawCount, node.prediction, *split)
    return list(trees.values())
