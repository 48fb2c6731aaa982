"""Tests for the operators that replace plain joins and windows when keys may be skewed."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tickertone.operators.asof import AsofLookup, asof_join
from tickertone.operators.features import join_one_to_one
from tickertone.operators.running_totals import with_running_totals
from tickertone.operators.skew import join_skewed
from tickertone.sources.tables import create_local_dataframe


def days(spark, value_column, *day_numbers):
    return create_local_dataframe(
        spark,
        [(day, None if day == 2 else day) for day in day_numbers],
        {"day": "int", value_column: "int"},
    )


def test_one_to_one_join_keeps_only_matching_keys(spark):
    joined_df = join_one_to_one(
        days(spark, "news", 1, 2, 3, None), days(spark, "price", 2, 3, 4, None), ["day"]
    )
    assert sorted(joined_df.collect()) == [(2, None, None), (3, 3, 3)]


@pytest.mark.parametrize(
    "news, prices, side",
    [((1, 2), (2, 4, 4), "right"), ((4, 4, 2), (2,), "left"), ((4, 4), (), "left")],
)
def test_one_to_one_join_raises_on_unmatched_duplicate_key(spark, news, prices, side):
    with pytest.raises(PySparkException, match=f"the {side} side repeats the key 4"):
        join_one_to_one(
            days(spark, "news", *news), days(spark, "price", *prices), ["day"]
        ).count()


@pytest.mark.parametrize("bucket_seconds, task_rows", [(4, 1000), (9, 1000), (50, 20)])
def test_asof_join_matches_brute_force_search(spark, bucket_seconds, task_rows):
    rng = np.random.default_rng(bucket_seconds)
    events = [(key, second) for key in "abc" for second in range(-60, 60)] + [
        ("a", None),
        ("a", 0),
    ]
    quotes = [
        (key, int(second))
        for key in "ab"
        for second in rng.choice(range(-60, 60), 12, replace=False)
    ]
    variants = [(False, False, 0), (False, True, -2), (True, False, 0), (True, True, 3)]

    def find_nearest_quote(key, event_time, forward, allow_equal, offset):
        distances = range(0 if allow_equal else 1, 10) if event_time is not None else []
        candidates = [
            event_time + offset + (distance if forward else -distance)
            for distance in distances
        ]
        return next((second for second in candidates if (key, second) in quotes), None)

    left_df, right_df = (
        create_local_dataframe(
            spark, rows, {"key": "string", "second": "int"}
        ).withColumn("time", F.timestamp_seconds("second"))
        for rows in (events, quotes)
    )
    lookups = [
        AsofLookup(
            {f"match_{index}": "second"},
            timedelta(seconds=9),
            forward,
            allow_equal,
            timedelta(seconds=offset),
        )
        for index, (forward, allow_equal, offset) in enumerate(variants)
    ]
    actual_df = asof_join(
        left_df,
        right_df,
        ["key"],
        "time",
        "time",
        lookups,
        timedelta(seconds=bucket_seconds),
        task_rows,
    )
    expected = [
        (*event, *(find_nearest_quote(*event, *variant) for variant in variants))
        for event in events
    ]
    assert Counter(map(tuple, actual_df.drop("time").collect())) == Counter(expected)


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    df = session.range(0, 100_000, numPartitions=16).withColumn(
        "key", F.expr("IF(id % 10 = 0, id % 1000, -1)")
    )
    joined_df = join_skewed(
        df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
    )
    skewed_key_pdf = (
        joined_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .query("key == -1")
    )
    assert set(skewed_key_pdf["last"]) == {99_999} and len(skewed_key_pdf) == 90_000
    assert skewed_key_pdf.task.value_counts().max() < 30_000


@pytest.mark.parametrize("groups", [["group"], []])
def test_running_totals_match_pandas_across_partitions(spark, groups):
    rng = np.random.default_rng(3)
    input_pdf = pd.DataFrame(
        {
            "group": rng.choice(
                ["hot", "a", "b", None], 5000, p=[0.9, 0.05, 0.01, 0.04]
            ),
            "tied": rng.integers(0, 2, 5000),
            "unique": rng.permutation(5000),
            "amount": rng.integers(-5, 10, 5000),
        }
    )
    schema = {"group": "string", "tied": "int", "unique": "int", "amount": "int"}
    input_df = create_local_dataframe(spark, input_pdf.itertuples(index=False), schema)
    actual_pdf = with_running_totals(
        input_df, groups, ["tied", "unique"], {"sum": F.col("amount")}
    ).toPandas()
    actual_pdf = actual_pdf.sort_values(["tied", "unique"])
    amounts = actual_pdf.assign(every=0).groupby(groups or "every", dropna=False).amount
    assert len(actual_pdf) == 5000
    assert list(actual_pdf.sum_so_far) == list(amounts.cumsum())
    assert list(actual_pdf.sum_total) == list(amounts.transform("sum"))
