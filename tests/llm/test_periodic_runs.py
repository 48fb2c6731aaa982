"""All texts in these tests are synthetic."""

import hashlib
import random
import re
from fractions import Fraction
from itertools import groupby, permutations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, prose
from tickertone.llm import queries
from tickertone.llm.batches import iter_range_chunks
from tickertone.llm.difference_cover import COVER, MODULUS, LongestCommonExtensionIndex
from tickertone.llm.periodic_runs import find_periodic_runs, collapse_repetitions


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_periodic_runs(words, min_words=24, min_repeats=3):
    """Find runs by trying every period at every position; return them and the words left after collapsing."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(str.__eq__, words, words[period:])):
            length = len(list(group)) + period
            if is_match and length >= max(min_words, min_repeats * period):
                run = words[start : start + length]
                if all(
                    run[shorter_period:] != run[:-shorter_period]
                    for shorter_period in range(1, period)
                ):
                    runs.append((start, length, period))
            start += length - period
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return sorted(runs), [word for pos, word in enumerate(words) if pos not in dropped]


def reference_digests(doc_id, words):
    runs, collapsed_words = reference_periodic_runs(words)
    top_run = min(
        runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None
    )
    lines = "".join(
        f"{start},{length},{period}\n"
        for start, length, period in sorted(runs, key=lambda run: run[::2])
    )
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (lines, " ".join(collapsed_words))
    ]
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        *digests,
        len(words),
        len(words) - len(collapsed_words),
    )


def make_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(0, 3))
    return make_nested_repeats(rng, depth - 1) * rng.randint(
        1, 5
    ) + make_nested_repeats(rng, depth - 1)


def fibonacci_word(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return list(current[:length])


def test_difference_cover_generates_every_residue():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


@settings(max_examples=40)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=70), st.integers(1, 9)),
        max_size=3,
    ),
    st.randoms(),
)
def test_longest_common_extensions_match_brute_force(segments, rng):
    symbols = [symbol for pattern, repeats in segments for symbol in pattern * repeats]
    pairs = list(
        permutations(rng.sample(range(len(symbols) + 1), min(40, len(symbols) + 1)), 2)
    )
    actual = LongestCommonExtensionIndex(np.array(symbols, int))(
        *np.array(pairs, int).reshape(-1, 2).T
    )
    assert actual.tolist() == [
        len(commonprefix([symbols[i:], symbols[j:]])) for i, j in pairs
    ]


@settings(max_examples=100)
@given(st.lists(st.tuples(st.integers(-5, 5), st.integers(0, 9))), st.integers(1, 7))
def test_ranges_are_fully_expanded_in_bounded_chunks(ranges, chunk_size):
    starts, sizes = np.array(ranges, int).reshape(-1, 2).T
    chunks = [
        list(zip(*arrays))
        for arrays in iter_range_chunks(starts, starts + sizes, chunk_size)
    ]
    assert all(len(chunk) <= chunk_size for chunk in chunks)
    assert sum(chunks, []) == [
        (i, start + offset)
        for i, (start, size) in enumerate(ranges)
        for offset in range(size)
    ]


@pytest.mark.parametrize("limits", [(24, 3), (1, 2), (50, 4)])
def test_runs_and_collapsed_texts_match_brute_force(spark, limits):
    rng = random.Random(12)
    texts = [
        make_nested_repeats(rng, depth) for depth in (1, 2, 3, 4) for _ in range(40)
    ] + [fibonacci_word(1000)]
    texts += [
        prose(seed, period).split() * 3
        for seed, period in enumerate((7, 8, 56, 57, 58, 114, 500))
    ] * 2
    rows = find_periodic_runs(
        create_documents_df(spark, enumerate(map(" ".join, texts))).coalesce(2), *limits
    ).collect()
    assert len(rows) == len(texts) and any(len(row.runs) > 3 for row in rows)
    for row in rows:
        runs, collapsed_words = reference_periodic_runs(texts[row.doc_id], *limits)
        assert (row.runs, row.collapsed, row.n_words - row.n_dropped) == (
            runs,
            " ".join(collapsed_words),
            len(collapsed_words),
        )


def test_edge_case_rows_ties_and_whitespace(spark):
    tied_runs = "a b " * 24 + "c " * 24 + "x y z " * 24
    mixed_whitespace = "\t" + "é\x0bÉ\r\n\x0c" * 12 + "n\xa0b\x1c " * 23
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, tied_runs),
        (4, mixed_whitespace),
        (4, mixed_whitespace),
        (5, "a " * 12),
        (6, "a " * 12),
    ]
    actual = queries.compute_run_digests(
        create_documents_df(spark, rows).coalesce(1)
    ).collect()
    assert actual == [
        reference_digests(doc_id, split_words(text)) for doc_id, text in rows
    ]
    assert actual[3][1:6] == (3, 0, 48, 2, 24_000) and actual[4].n_runs == 1
    assert find_periodic_runs(create_documents_df(spark, [])).collect() == []


def test_very_long_texts_are_searched_without_truncation(spark):
    pattern = " ".join(map(str, range(100_000)))
    rows = [(1, f"start {pattern} {pattern} {pattern} end"), (2, "go " * 300_000)]
    actual = sorted(
        find_periodic_runs(create_documents_df(spark, rows))
        .select("doc_id", "runs", "collapsed")
        .collect()
    )
    assert actual == [
        (1, [(1, 300_000, 100_000)], f"start {pattern} end"),
        (2, [(0, 300_000, 1)], "go"),
    ]


def test_query_processes_each_text_once_without_shuffle(spark, sample_dir):
    result_df = queries.document_runs(spark, sample_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("find_periodic_runs(") == 1 and "Exchange" not in plan
    texts = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = {row.doc_id: row for row in result_df.collect()}
    assert len(actual) == len(texts)
    assert all(
        actual[doc_id] == reference_digests(doc_id, split_words(text))
        for doc_id, text in texts
        if len(text) < 1500
    )


def test_collapse_repetitions_preserves_whitespace_and_other_columns(spark):
    def reference_collapse(text):
        runs = reference_periodic_runs(split_words(text))[0]
        dropped = {
            pos
            for start, length, period in runs
            for pos in range(start + period, start + length)
        }
        tokens = re.findall(r"\s*\S+|\s+", text, re.ASCII)
        return "".join(token for pos, token in enumerate(tokens) if pos not in dropped)

    rng = random.Random(3)
    separators = [" ", "\n\n", "\t ", "\r\n"]
    texts = [
        "".join(
            f"{rng.choice(separators)}é\u00a0{word}"
            for word in make_nested_repeats(rng, 3)
        )
        for _ in range(40)
    ]
    texts += [
        None,
        "",
        " \n",
        prose(1),
        *2 * ["  Title\n\n" + "buy it now\n" * 30 + "\n\tThe end\n"],
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    rows = sorted(collapse_repetitions(docs_df).collect())
    assert [row.text for row in rows] == [
        text and reference_collapse(text) for text in texts
    ]
    assert rows[-1].text == "  Title\n\nbuy it now\n\n\tThe end\n"
    assert list(rows[0].asDict()) == docs_df.columns and set(rows[0][2:]) == {"extra"}
    assert collapse_repetitions(
        create_documents_df(spark, [(None, "one two")])
    ).first()[:2] == (None, "one two")
    assert collapse_repetitions(create_documents_df(spark, [])).isEmpty()
