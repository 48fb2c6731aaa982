"""Reshape news from the wide daily format to one row per headline, and from a feed to the wide format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.dates import month_start, utc_date
from tickertone.functions.text import clean_headline
from tickertone.schemas import SLOTS, quoted, require_columns

# 2**14 registers give a standard error below 1%.
_SKETCH_BITS = 14


def explode_headlines(
    news: DataFrame, drop_empty: bool = False, slots: Sequence[str] = SLOTS
) -> DataFrame:
    """Return one row per slot with a 1-based ``slot`` and the cleaned ``headline``. Other columns are kept."""
    require_columns(news, slots, "wide news")
    other_cols = [name for name in news.columns if name not in slots]
    cells = news.selectExpr(
        "*", f"posexplode(array({', '.join(map(quoted, slots))})) AS (index, cell)"
    )
    if drop_empty:
        cells = cells.filter(F.isnotnull("cell") & (clean_headline("cell") != ""))
    return cells.select(
        *other_cols,
        (F.col("index") + 1).alias("slot"),
        clean_headline("cell").alias("headline"),
    )


def explode_headlines_with_counts(
    news: DataFrame, slots: Sequence[str] = SLOTS
) -> DataFrame:
    """Explode headlines, collapsing each row's null slots into one empty headline weighted by ``headline_count``.

    Most slots are null for most instruments, so computing a mean scores far fewer rows than with ``explode_headlines``.
    """
    require_columns(news, slots, "wide news")
    other_cols = [name for name in news.columns if name not in slots]
    null_count_sql = " + ".join(f"int({quoted(slot)} IS NULL)" for slot in slots)
    cells = news.selectExpr("*", f"{null_count_sql} AS null_slots").selectExpr(
        "*",
        f"posexplode(array({', '.join(map(quoted, slots))}, NULL)) AS (index, cell)",
    )
    count = F.when(F.col("index") == len(slots), F.col("null_slots")).otherwise(
        F.isnotnull("cell").cast("int")
    )
    return cells.filter(count > 0).select(
        *other_cols,
        count.alias("headline_count"),
        clean_headline("cell").alias("headline"),
    )


def filter_attributed(feed: DataFrame) -> DataFrame:
    """Return the feed rows with a non-null ``symbol`` and ``published_at``."""
    return feed.filter(F.isnotnull("symbol") & F.isnotnull("published_at"))


def deduplicate_headlines(feed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``headline_id``. Duplicates are exact copies, so only the requested columns are shuffled."""
    return feed.select("headline_id", *columns).distinct()


def with_clean_headline(headlines: DataFrame) -> DataFrame:
    return headlines.withColumn("headline", clean_headline("headline"))


def to_wide_news(feed: DataFrame, slots: Sequence[str] = SLOTS) -> DataFrame:
    """Pivot the top-voted raw headlines per instrument and UTC day into slots, with the day's total headline count."""
    day_keys = ["symbol", "news_date"]
    dated = (
        filter_attributed(feed)
        .filter(F.isnotnull("headline"))
        .withColumn("news_date", utc_date("published_at"))
    )
    headlines = deduplicate_headlines(dated, *day_keys, "votes", "headline")
    counts = headlines.groupBy(*day_keys).agg(F.count("*").alias("headline_count"))
    # Spark also applies the rank limit before the shuffle, so each task shuffles few rows even for a high-volume day.
    rank = F.row_number().over(
        Window.partitionBy(*day_keys).orderBy(F.desc_nulls_last("votes"), "headline_id")
    )
    top_headlines = (
        headlines.withColumn("place", rank)
        .filter(F.col("place") <= len(slots))
        .groupBy(*day_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "headline")))[
                "headline"
            ].alias("texts")
        )
    )
    slot_cols = [F.get("texts", index).alias(slot) for index, slot in enumerate(slots)]
    return counts.join(top_headlines, day_keys).select(
        *day_keys, "headline_count", *slot_cols
    )


def estimate_distinct_headlines(headlines: DataFrame) -> DataFrame:
    """Return exact headline counts and approximate distinct counts, per month and for ``all`` months.

    The overall estimate merges the monthly HyperLogLog sketches, so the texts are read once and never shuffled.
    """
    monthly = (
        headlines.filter(F.isnotnull("news_date"))
        .groupBy(month_start("news_date").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("headline", _SKETCH_BITS).alias("sketch"),
        )
    )
    period = F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))).alias(
        "period_name"
    )
    return (
        monthly.select(period, "rows", "sketch")
        .groupBy("period_name")
        .agg(
            F.sum("rows").alias("headline_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
