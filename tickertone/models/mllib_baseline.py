"""Boosted trees as a plain Spark ML pipeline, for teams that serve ``PipelineModel`` files.

Unlike ``models.fitting``, it computes split thresholds from a sample and always sorts missing values lowest.
"""

import sys
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tickertone.models.boosting import BoostingSettings
from tickertone.models.trees import with_prediction_columns
from tickertone.schemas import FEATURES, PREDICTION, require_columns


def fit_pipeline(
    labelled_df: DataFrame,
    settings: BoostingSettings,
    features: Sequence[str] = FEATURES,
) -> PipelineModel:
    """Fit a pipeline that selects features by name.

    ``GBTClassifier`` rejects missing values, so they are imputed with a sentinel that sorts lowest.
    """
    require_columns(labelled_df, ["label", *features], "training rows")
    impute_sql = ", ".join(
        f"IF(abs({name}) < double('Infinity'), {name}, {-sys.float_info.max / 2!r}D) AS _{name}"
        for name in features
    )
    classifier = GBTClassifier(
        featuresCol="_features",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step_size(tree_no=2),
        maxBins=settings.bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"_{name}" for name in features], outputCol="_features"
        ),
        classifier,
    ]
    return Pipeline(stages=stages).fit(labelled_df)


def with_pipeline_predictions(df: DataFrame, pipeline: PipelineModel) -> DataFrame:
    """Add ``pred_prob`` and ``pred_label``, dropping the pipeline's intermediate columns."""
    return with_prediction_columns(
        pipeline.transform(df), vector_to_array("probability")[1]
    ).select(*df.columns, *PREDICTION)
