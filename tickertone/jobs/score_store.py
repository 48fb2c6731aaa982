"""Jobs that reduce the cost of sentiment scoring through score caching and model distillation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.dates import utc_midnight
from tickertone.functions.numeric import argmax_name
from tickertone.jobs.inputs import read_lexicon
from tickertone.models.distillation import learn_token_weights
from tickertone.operators.news import with_clean_headline, deduplicate_headlines
from tickertone.operators.outside_scores import get_latest_scores
from tickertone.operators.sentiment import Scorer, with_sentiment
from tickertone.schemas import TONES, double_fields
from tickertone.sources.stored_tables import AppendTable


class ScoreStore:
    """Caches sentiment scores by cleaned headline text. Each run commits atomically, and no text is scored twice."""

    def __init__(self, spark: SparkSession, base_path: str, scorer: Scorer):
        self.scores = AppendTable(
            spark,
            base_path,
            {"headline": "string", **double_fields(TONES), "scored_in_run": "int"},
        )
        self._scorer = scorer

    def backfill(self, feed: DataFrame) -> DataFrame:
        """Score and store the feed's uncached headlines, and return the new scores."""
        run_id = self.scores.next_version()
        unscored = (
            with_clean_headline(feed.select("headline"))
            .distinct()
            .join(self.scores.read(), "headline", "left_anti")
        )
        return self.scores.write(
            with_sentiment(unscored, self._scorer).withColumn(
                "scored_in_run", F.lit(run_id)
            ),
            run_id,
        )

    def with_uses(self, feed: DataFrame) -> DataFrame:
        """Return the stored scores with a ``uses`` count of matching headlines in the deduplicated feed."""
        usage_counts = (
            with_clean_headline(deduplicate_headlines(feed, "headline"))
            .groupBy("headline")
            .agg(F.count("*").alias("uses"))
        )
        return (
            self.scores.read()
            .join(usage_counts, "headline", "left")
            .fillna({"uses": 0})
        )


def distill(
    feed: DataFrame,
    outputs: DataFrame,
    teacher: str,
    test_start: date,
    weights_path: str,
) -> DataFrame:
    """Learn token weights from the teacher model's labels, save them, and score every headline with the saved weights.

    Headlines received on or after ``test_start`` are held out to evaluate agreement with the teacher.
    """
    teacher_scores = get_latest_scores(outputs.filter(F.col("scorer") == teacher))
    teacher_labels = teacher_scores.select(
        "headline_id", F.col("tone").alias("teacher_tone")
    )
    data_split = (
        F.when(F.isnull("teacher_tone"), "unlabelled")
        .when(F.col("received_at") < utc_midnight(test_start), "train")
        .otherwise("test")
    )
    headlines = deduplicate_headlines(feed, "headline", "received_at").join(
        teacher_labels, "headline_id", "left"
    )
    headlines = with_clean_headline(headlines).withColumn("data_role", data_split)
    training_data = headlines.filter(F.col("data_role") == "train")
    learn_token_weights(training_data, "headline", "teacher_tone", weights_path)
    return with_sentiment(
        headlines, read_lexicon(feed.sparkSession, weights_path)
    ).select(
        "headline_id",
        "teacher_tone",
        "data_role",
        *TONES,
        argmax_name({tone: F.col(tone) for tone in TONES}).alias("pred_tone"),
    )
