"""Tests for splitting a single CSV file across tasks. All file contents are synthetic."""

import bz2
import codecs
import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tickertone.cli import main
from tickertone.jobs.inputs import read_news
from tickertone.jobs.news_archive import score_news_file, score_valid_records
from tickertone.schemas import SLOTS
from tickertone.sources import csv_ranges
from tickertone.sources.csv_files import read_csv, read_numbered_csv
from tickertone.sources.releases import ReleaseStore
from tickertone.sources.tables import repartition_if_needed

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
COLUMN_NAMES = ["a", "b", "c"]
FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\n\n",
    "\n1,2,3\n",
    '","',
    "x",
    " ",
    "é",
    "￿",
    "￾1",
    "\\",
]


def make_edge_case_records(seed, num_records):
    rng = random.Random(seed)
    return [
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 4))) for _ in COLUMN_NAMES]
        for _ in range(num_records)
    ]


def to_csv_text(records, line_end="\n", header=COLUMN_NAMES):
    """Serialize records to CSV bytes with a blank line after every seventh record and the last line unterminated."""
    lines = []
    for i, record in enumerate([header, *records]):
        csv.writer(buffer := io.StringIO()).writerow(record)
        lines += [buffer.getvalue()[:-2], *[""] * (i % 7 == 3)]
    return line_end.join(lines).encode()


def collect_in_load_order(df):
    return [
        list(row[: len(COLUMN_NAMES)])
        for row in sorted(df.collect(), key=lambda row: row.loaded)
    ]


def count_nonempty_partitions(df):
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_split_read_preserves_rows_and_load_order(spark, setting, tmp_path, line_end):
    records = make_edge_case_records(len(line_end), 250)
    (tmp_path / "one [1] 100%.csv").write_bytes(
        codecs.BOM_UTF8 + to_csv_text(records, line_end)
    )
    unsplit_df = read_csv(spark, str(tmp_path), {}, COLUMN_NAMES, "loaded")
    assert (
        collect_in_load_order(unsplit_df) == records
        and count_nonempty_partitions(unsplit_df) == 1
    )

    setting(MAX_PARTITION_BYTES_KEY, "211")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    split_df = read_csv(spark, str(tmp_path), {}, COLUMN_NAMES, "loaded")
    assert (
        collect_in_load_order(split_df) == records
        and count_nonempty_partitions(split_df) > 15
    )


def test_range_boundaries_can_fall_on_any_byte(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'a\r\n"\r\n""\n",b\r\n\r\n5"\r\n"\n"\r\n')
    records_df, counts_df = csv_ranges.read_records_by_range(
        spark, [str(tmp_path / "a.csv")], "\r\n", range_bytes=1
    )
    assert sorted(records_df.drop("file").collect()) == [
        (1, '"\r\n""\n",b'),
        (2, '5"'),
        (3, '"\n"'),
    ]
    assert counts_df.first().records == 3


def test_quoted_field_with_record_like_content_can_span_many_ranges(
    spark, setting, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_ranges, "GUESSED_PIECE_BYTES", 50)
    simple_records = [[str(i), "x", "y"] for i in range(200)]
    records = [*simple_records, ["long", "1,2,3\n" * 400, "end"], *simple_records]
    (tmp_path / "a.csv").write_bytes(to_csv_text(records))
    setting(MAX_PARTITION_BYTES_KEY, "500")
    actual = (
        read_numbered_csv(spark, str(tmp_path), {}, COLUMN_NAMES)
        .select("record_no", *COLUMN_NAMES)
        .collect()
    )
    assert sorted(actual) == [(i, *record) for i, record in enumerate(records, 1)]


def test_quote_in_unquoted_field_is_literal_and_ranges_are_stable_across_passes(
    spark, setting, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "a,b,c\n" + 'a 5" disk,x,y\n1,"two\nlines",3\n' * 60
    )
    setting(MAX_PARTITION_BYTES_KEY, "190")
    df = read_csv(spark, str(tmp_path), {}, COLUMN_NAMES, "loaded")
    setting(MAX_PARTITION_BYTES_KEY, "77")
    assert (
        collect_in_load_order(df)
        == [['a 5" disk', "x", "y"], ["1", "two\nlines", "3"]] * 60
    )


def test_record_numbers_are_consecutive_across_mixed_file_sizes_and_layouts(
    spark, setting, tmp_path
):
    records = make_edge_case_records(5, 130)
    (tmp_path / "1.csv").write_bytes(to_csv_text(records[:3]))
    (tmp_path / "2.csv").write_bytes(to_csv_text([]))
    (tmp_path / "3.csv").write_bytes(
        to_csv_text(
            [record[::-1] for record in records[3:120]], "\r\n", COLUMN_NAMES[::-1]
        )
    )
    (tmp_path / "4.csv.gz").write_bytes(gzip.compress(to_csv_text(records[120:])))
    setting(MAX_PARTITION_BYTES_KEY, "600")
    assert (
        collect_in_load_order(
            read_csv(spark, str(tmp_path), {}, COLUMN_NAMES, "loaded")
        )
        == records
    )
    actual = (
        read_numbered_csv(spark, str(tmp_path), {}, COLUMN_NAMES)
        .select("record_no", "file_no", *COLUMN_NAMES)
        .collect()
    )
    assert sorted(actual) == [
        (i, 1 + (i > 3) + (i > 120), *record) for i, record in enumerate(records, 1)
    ]


@pytest.mark.parametrize(
    "record, complaint",
    [("0.7,x,y", "a must be int"), ("1,x,y,", "a record has more cells")],
)
def test_split_read_raises_on_malformed_records(
    spark, setting, tmp_path, record, complaint
):
    (tmp_path / "bad.csv").write_text("a,b,c\n" + "1,x\n" * 200 + record)
    setting(MAX_PARTITION_BYTES_KEY, "300")
    with pytest.raises(Exception, match=f"bad.csv: {complaint}"):
        read_csv(spark, str(tmp_path), {"a": "int"}, COLUMN_NAMES).select("a").collect()


@pytest.mark.parametrize(
    "name, encoded, shuffled",
    [("news.csv", bytes, False), ("news.csv.gz", gzip.compress, True)],
)
def test_single_news_file_uses_all_cores_and_is_repartitioned_only_if_gzipped(
    spark, tmp_path, name, encoded, shuffled
):
    cores = spark.sparkContext.defaultParallelism
    rng = random.Random(1)
    if cores < 3:
        pytest.skip("a file is only shared between three cores or more")
    records = [
        ["2023-01-02", 1, *(rng.randbytes(500).hex() for _ in SLOTS)]
        for _ in range(25 * cores)
    ]
    (tmp_path / name).write_bytes(
        encoded(
            to_csv_text(records, header=["Date", "Label", *map(str.capitalize, SLOTS)])
        )
    )
    news_df = read_news(spark, str(tmp_path / name))
    partitioned_df = repartition_if_needed(news_df, "row_id")
    assert (partitioned_df is not news_df) == shuffled and count_nonempty_partitions(
        partitioned_df
    ) == cores


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_bzip2_file_is_split_across_tasks_by_block(spark, setting, tmp_path, line_end):
    rng = random.Random(2)
    records = [
        [a, b, f"{rng.randbytes(40).hex()}\n{c}"]
        for a, b, c in make_edge_case_records(3, 6000)
    ]
    (tmp_path / "a.csv.bz2").write_bytes(
        bz2.compress(to_csv_text(records, line_end), compresslevel=1)
    )
    setting(MAX_PARTITION_BYTES_KEY, "30000")
    split_df = read_csv(spark, str(tmp_path), {}, COLUMN_NAMES, "loaded")
    assert (
        collect_in_load_order(split_df) == records
        and count_nonempty_partitions(split_df) > 5
    )


def test_malformed_records_can_be_kept_with_record_number_reason_and_raw_text(
    spark, setting, tmp_path
):
    (tmp_path / "bad.csv").write_text(
        'a,b,fault\n1,x,y\n0.7,"two\nlines",y\nNA,x\nz,x,y,\n5,x,y'
    )
    setting(MAX_PARTITION_BYTES_KEY, "9")
    df = read_numbered_csv(spark, str(tmp_path), {"a": "int"}, ["a"], keep_faulty=True)
    assert sorted(
        df.select("record_no", "a", "fault.reason", "fault.record").collect()
    ) == [
        (1, 1, None, None),
        (2, None, "a must be int, not 0.7", '0.7,"two\nlines",y'),
        (3, None, None, None),
        (4, None, "a record has more cells than the header", "z,x,y,"),
        (5, 5, None, None),
    ]


def test_valid_records_are_scored_and_published_only_within_reject_threshold(
    spark, odd_dir, scorer, tmp_path
):
    header = ["Date", "Label", *map(str.capitalize, SLOTS)]
    records = [
        [f"2023-01-{day:02}", day % 2, *(f"gain\n{slot}" for slot in SLOTS)]
        for day in range(1, 21)
    ]
    (tmp_path / "sound.csv").write_bytes(to_csv_text(records, header=header))
    records[4][0], records[11][1] = "yesterday", "up"
    (tmp_path / "faulty.csv").write_bytes(to_csv_text(records, header=header))
    input_args = [
        f"--news={tmp_path}/faulty.csv",
        f"--token-weights={odd_dir}/token_weights.parquet",
    ]
    main(["score-news", *input_args, f"--output={tmp_path}/store", "--tolerate=0.1"])

    store = ReleaseStore(spark, f"{tmp_path}/store")
    baseline_df = score_news_file(
        spark, f"{tmp_path}/sound.csv", scorer, f"{tmp_path}/whole"
    )
    assert_same_rows(
        store.read()["headlines"], baseline_df.filter("record_no NOT IN (5, 12)")
    )
    reasons = sorted(store.read()["rejects"].select("record_no", "reason").collect())
    assert reasons == [
        (5, "news_date must be date, not yesterday"),
        (12, "label must be int, not up"),
    ]
    with pytest.raises(ValueError, match="2 of 20 records are faulty, first number 5"):
        score_valid_records(
            spark, f"{tmp_path}/faulty.csv", scorer, f"{tmp_path}/store", 0.05
        )
    assert store.numbers() == [1]


@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_mixed_line_endings_parse_identically_across_partition_sizes(
    spark, setting, tmp_path, header_end
):
    records = [*make_edge_case_records(4, 40), *[[str(i), "x", "y"] for i in range(20)]]
    rng = random.Random(4)
    content = (",".join(COLUMN_NAMES) + header_end).encode()
    for record in records:
        content += to_csv_text([], header=record) + rng.choice(
            [b"\n", b"\r\n", b"\n\r\n"]
        )
    (tmp_path / "a.csv").write_bytes(content)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content))
    assert (
        collect_in_load_order(
            read_csv(spark, str(tmp_path), {}, COLUMN_NAMES, "loaded")
        )
        == 2 * records
    )
    setting(MAX_PARTITION_BYTES_KEY, "211")
    assert (
        collect_in_load_order(
            read_csv(spark, str(tmp_path), {}, COLUMN_NAMES, "loaded")
        )
        == 2 * records
    )


def test_small_files_share_a_partition_and_unclosed_quote_ends_at_eof(
    spark, setting, tmp_path
):
    files = [tmp_path / f"{i}.csv" for i in range(6)]
    for i, file in enumerate(files):
        file.write_text(f'a\n{i}\n"cut\noff')
    setting("spark.sql.files.openCostInBytes", "1")
    records_df = csv_ranges.read_whole_file_records(
        spark, list(map(str, files)), "\n", largest_bytes=1000
    )
    expected = [record for i in range(6) for record in ((1, str(i)), (2, '"cut\noff'))]
    assert [
        row[1:] for row in sorted(records_df.collect())
    ] == expected and count_nonempty_partitions(records_df) == 1
    with pytest.raises(Exception, match="has grown"):
        csv_ranges.read_whole_file_records(
            spark, [str(files[0])], "\n", largest_bytes=6
        ).collect()
