"""Tests for headline cleaning and CSV parsing. The malformed inputs are synthetic."""

import csv
import io
import sys

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickertone.functions.csv_text import (
    split_csv_cells,
    parse_csv_header,
    split_csv_records,
    unquote,
)
from tickertone.functions.text import NULL_MARKERS, clean_headline
from tickertone.sources.tables import create_local_dataframe

CLEANING_CASES = {
    'b"Oil up"': "Oil up",
    "b'Oil up'": "Oil up",
    " \tb'x'\n": "x",
    "b' x '": " x ",
    'b"': "",
    " b' ": "",
    "b''": "",
    "b\"mixed'": "b\"mixed'",
    "b'open": "b'open",
    "B'x'": "B'x'",
    "b'it\\'s'": "it\\'s",
    "b'a\nb'": "a\nb",
    "b'b\"x\"'": 'b"x"',
    " $1 \\2 ": "$1 \\2",
    " NA ": "NA",
    "b'NA'": "NA",
    "\u200bx\ufeff": "\u200bx\ufeff",
    None: "",
    **dict.fromkeys(NULL_MARKERS, ""),
}
WHITESPACE_CHARS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]


def evaluate(spark, texts, expression):
    df = create_local_dataframe(
        spark, enumerate(texts), {"place": "int", "text": "string"}
    )
    return [row[1] for row in sorted(df.select("place", expression).collect())]


def test_cleaning_cases(spark):
    assert evaluate(spark, CLEANING_CASES, clean_headline("text")) == list(
        CLEANING_CASES.values()
    )


def test_cleaning_trims_all_unicode_whitespace(spark):
    texts = [
        text
        for space in WHITESPACE_CHARS
        for text in (f"{space}a b", f"a b{space}", f"{space}b'a b'{space}")
    ]
    assert set(evaluate(spark, texts, clean_headline("text"))) == {"a b"}


inner_text_strategy = st.text("b'\" \n\xa0xé\N{CHART WITH UPWARDS TREND}")


@given(
    st.lists(
        st.tuples(
            inner_text_strategy, st.sampled_from("'\""), st.text(WHITESPACE_CHARS)
        ),
        min_size=50,
    )
)
def test_cleaning_strips_bytes_literal_wrapper_and_padding(spark, cases):
    texts = [
        f"{padding}b{quote}{inner}{quote}{padding[1:]}"
        for inner, quote, padding in cases
    ]
    assert evaluate(spark, texts, clean_headline("text")) == [
        inner for inner, _, _ in cases
    ]


def test_long_text_does_not_cause_stack_overflow(spark):
    text = "word ' " * 200_000
    assert evaluate(spark, [f" b'{text}' "], clean_headline("text")) == [text]
    record = '"' + 'a""b,' * 200_000 + '",' + "x," * 100_000
    assert evaluate(
        spark, [record], F.size(split_csv_cells(F.get(split_csv_records("text"), 0)))
    ) == [100_002]


records = st.lists(
    st.lists(st.text('ab ,"\\\r\né'), min_size=2, max_size=4), min_size=1, max_size=4
)


@given(
    st.lists(records, min_size=15, max_size=25),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from(["", "\ufeff"]),
)
def test_csv_parsing_round_trips_csv_writer_output(
    spark, files, line_terminator, byte_order_mark
):
    texts = []
    for rows in files:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator).writerows([[], *rows, []])
        texts.append(byte_order_mark + buffer.getvalue())
    parsed = F.transform(
        split_csv_records("text"),
        lambda record: F.transform(split_csv_cells(record), unquote),
    )
    assert evaluate(spark, texts, parsed) == files
    assert evaluate(spark, texts, parse_csv_header("text")) == [
        rows[0] for rows in files
    ]
