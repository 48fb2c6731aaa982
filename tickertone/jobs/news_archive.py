"""Jobs that score a full news history from one large CSV file."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs.inputs import NEWS_COLUMNS
from tickertone.operators.news import explode_headlines
from tickertone.operators.sentiment import Scorer, with_sentiment
from tickertone.schemas import NEWS_DAYS, SLOTS
from tickertone.sources.csv_files import read_numbered_csv
from tickertone.sources.outputs import require_no_path_overlap
from tickertone.sources.releases import Release, ReleaseStore
from tickertone.sources.tables import repartition_if_needed, write_table
from tickertone.sources.workspace import staged

HEADLINES, REJECTS = "headlines", "rejects"


def score_news_file(
    spark: SparkSession, news_path: str, scorer: Scorer, output_path: str
) -> DataFrame:
    """Clean and score every headline slot of every record, and write them as Parquet, overwriting existing output.

    ``record_no`` is the record's 1-based position in the file. Duplicate and undated records are retained, as is any
    ``symbol`` column. Each task reads, scores and writes one input split, so the text is not shuffled.
    """
    require_no_path_overlap(spark, output_path, news_path)
    return write_table(
        _score_headlines(
            read_numbered_csv(spark, news_path, NEWS_DAYS, NEWS_COLUMNS), scorer
        ),
        output_path,
    )


def score_valid_records(
    spark: SparkSession,
    news_path: str,
    scorer: Scorer,
    output_path: str,
    max_reject_fraction: float,
) -> Release:
    """Like ``score_news_file``, but tolerate a limited fraction of malformed records.

    The scored ``headlines`` and the ``rejects`` are published together as one release, and every record is in one of
    the two. Each reject has its ``record_no``, ``file``, ``reason`` and raw ``record``, so that it can be corrected.
    A reject rate above ``max_reject_fraction`` suggests the wrong input file, so the job then fails before it
    scores or publishes anything.
    """
    if not 0 <= max_reject_fraction <= 1:
        raise ValueError(
            "the tolerated share of faulty records must lie between 0 and 1"
        )
    require_no_path_overlap(spark, output_path, news_path)
    store = ReleaseStore(spark, output_path)
    with staged(
        read_numbered_csv(spark, news_path, NEWS_DAYS, NEWS_COLUMNS, keep_faulty=True)
    ) as news:
        rejects = news.filter("fault IS NOT NULL").select("record_no", "fault.*")
        reject_count = rejects.count()
        record_count = news.count()
        if reject_count > max_reject_fraction * record_count:
            record_no, file, reason = (
                rejects.drop("record").orderBy("record_no").first()
            )
            raise ValueError(
                f"{reject_count} of {record_count} records are faulty, first number {record_no} in {file}: {reason}"
            )
        draft = store.draft()
        draft.write(REJECTS, rejects)
        draft.write(HEADLINES, _score_headlines(news.filter("fault IS NULL"), scorer))
    return store.read(draft.publish())


def _score_headlines(news: DataFrame, scorer: Scorer) -> DataFrame:
    passthrough_columns = [
        name for name in ("symbol", "news_date", "label") if name in news.columns
    ]
    headlines = explode_headlines(
        repartition_if_needed(
            news.select("record_no", *passthrough_columns, *SLOTS), "record_no"
        )
    )
    return with_sentiment(
        headlines.select("record_no", "slot", *passthrough_columns, "headline"), scorer
    )
