import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tickertone.llm import decontamination, queries
from tickertone.llm.decontamination import (
    BenchmarkSegmentIndex,
    find_benchmark_matches,
    myers_distances,
    remove_contaminated_docs,
)
from tickertone.sources.tables import create_local_dataframe
from tickertone.sources.workspace import get_checkpoint_dir


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, {"item_id": "bigint", "text": "string"})
    )


def reference_edit_distances(pattern, text, anchored=False):
    """Return the last row of the standard dynamic-programming edit-distance matrix."""
    row = list(range(len(text) + 1)) if anchored else [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (pattern_token != text_token),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[1:]


@settings(max_examples=300)
@given(
    st.text("abc", min_size=1, max_size=90),
    st.text("abcd", max_size=120),
    st.booleans(),
)
def test_myers_matches_reference_edit_distances(pattern, text, anchored):
    assert list(myers_distances(pattern, text, anchored)) == reference_edit_distances(
        pattern, text, anchored
    )


@pytest.mark.parametrize(
    ("error_rate", "index_bytes"), [(0.2, 1 << 20), (0.3, 400), (0.0, 1 << 20)]
)
def test_benchmark_search_matches_brute_force(spark, error_rate, index_bytes):
    rng = random.Random(8)
    items = [
        prose(-i, size, vocabulary=12).split()
        for i, size in enumerate([1, 3, 5, 9, 14, 20, 33, 70], 1)
    ]
    texts = []
    for i in range(120):
        passage = list(rng.choice(items))
        for _ in range(rng.randint(0, len(passage) // 3)):
            pos = rng.randrange(len(passage))
            passage[pos : pos + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 1)
        texts.append(
            " ".join(
                [
                    prose(i, i % 5, vocabulary=12),
                    *passage,
                    prose(i + 500, i % 7, vocabulary=12),
                ]
            )
        )

    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    rows = find_benchmark_matches(
        create_documents_df(spark, enumerate(texts)),
        benchmark_df,
        error_rate,
        index_bytes,
    ).collect()
    assert len(rows) == len(texts)
    for doc_id, matches in rows:
        min_dists = [
            min(reference_edit_distances(item, texts[doc_id].split())) for item in items
        ]
        expected = [
            (i, min_dists[i])
            for i, item in enumerate(items)
            if min_dists[i] <= error_rate * len(item) + 1e-9
        ]
        assert [match[:2] for match in matches] == expected
        for item_id, distance, start, end, item_words in matches:
            assert item_words == len(items[item_id])
            assert (
                reference_edit_distances(
                    items[item_id], texts[doc_id][start:end].split(), anchored=True
                )[-1]
                == distance
            )


@settings(max_examples=500)
@given(
    st.lists(st.text("abc", max_size=14), max_size=4),
    st.lists(st.text("abcd", max_size=25), min_size=1, max_size=4),
    st.sampled_from([0.0, 0.2, 0.34, 0.5]),
)
def test_bigram_prefilter_has_no_false_negatives(items, texts, error_rate):
    index = BenchmarkSegmentIndex(
        list(range(len(items))), pa.array(map(" ".join, items), pa.string()), error_rate
    )
    for text, matches in zip(
        texts, index.search(pa.array(map(" ".join, texts), pa.string())).to_pylist()
    ):
        min_dists = [
            min(reference_edit_distances(item, text), default=len(item))
            for item in items
        ]
        expected = [
            (i, min_dists[i])
            for i, item in enumerate(items)
            if item and min_dists[i] <= error_rate * len(item)
        ]
        assert (
            sorted((match["item_id"], match["distance"]) for match in matches)
            == expected
        )


def test_phrase_shared_by_all_items_triggers_no_edit_distance_calls(monkeypatch):
    patterns = []

    def myers_spy(pattern, text, anchored=False):
        patterns.append(pattern)
        return myers_distances(pattern, text, anchored)

    monkeypatch.setattr(decontamination, "myers_distances", myers_spy)
    items = [f"which of the following is true {prose(i, 20)}" for i in range(2000)]
    texts = [
        f"{prose(i)} which of the following is true {prose(2 * i)}"
        for i in range(5001, 5050)
    ] + [items[7]]
    matches = BenchmarkSegmentIndex(
        list(range(len(items))), pa.array(items), 0.2
    ).search(pa.array(texts))
    assert (
        matches.value_lengths().to_pylist() == [0] * 49 + [1]
        and matches[-1][0]["item_id"].as_py() == 7
    )
    assert len(patterns) == 2


def test_handles_edge_case_rows_and_ignores_formatting(spark):
    item = "What is the capital of the little country?"
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (2, None),
            (3, ""),
            (4, "?!"),
            (None, "北京是中国的首都"),
        ],
    )
    rows = [(1, "É: WHAT is\nthe capital -- of the tiny country"), (2, None), (3, "")]
    rows += [
        (None, "我想北京是中国的首都吧"),
        (4, "what is the capital"),
        (5, "of the little country"),
    ]
    rows += [(6, "what is the capital " * 50_000 + item)] * 2
    docs = create_documents_df(spark, rows).coalesce(1)
    actual = [
        (doc_id, list(map(tuple, matches)))
        for doc_id, matches in find_benchmark_matches(docs, benchmark_df).collect()
    ]
    null_id_row = (None, [(None, 0, 2, 10, 8)])
    long_doc_row = (6, [(1, 0, 1_000_000, 1_000_041, 8)])
    assert actual == [
        (1, [(1, 1, 3, 45, 8)]),
        (2, []),
        (3, []),
        null_id_row,
        (4, []),
        (5, []),
        long_doc_row,
        long_doc_row,
    ]
    clean_df = remove_contaminated_docs(docs, benchmark_df)
    assert clean_df.columns == docs.columns and [
        row.doc_id for row in clean_df.collect()
    ] == [2, 3, 4, 5]


def test_sharded_benchmark_checkpoints_matches_without_text(spark):
    items = [prose(i, 30) for i in range(1, 11)]
    rows = [(i, f"{prose(100 + i)} {item}") for i, item in enumerate(items)] * 2
    rows += [(None, prose(50)), (99, None)] * 2
    docs = create_documents_df(spark, rows)
    existing_files = set(Path(get_checkpoint_dir(spark)).rglob("*.parquet"))
    clean_df = remove_contaminated_docs(
        docs,
        create_benchmark_df(spark, enumerate(items)),
        index_bytes=len("".join(items)) // 5 + 1,
    )
    assert collect_row_counts(clean_df) == collect_row_counts(
        create_documents_df(spark, rows[-4:])
    )
    new_files = set(Path(get_checkpoint_dir(spark)).rglob("*.parquet")) - existing_files
    assert new_files and all(
        pq.read_schema(file).names == ["digest", "matches"] for file in new_files
    )


def test_short_item_is_matched_but_removal_raises_by_default(spark):
    docs = create_documents_df(spark, [(1, "the end"), (2, "an end")])
    benchmark_df = create_benchmark_df(spark, [(7, "The"), (8, "?")])
    assert sorted(find_benchmark_matches(docs, benchmark_df).collect()) == [
        (1, [(7, 0, 0, 3, 1)]),
        (2, []),
    ]
    with pytest.raises(ValueError, match=r"such as \[7\] have fewer than 5 words"):
        remove_contaminated_docs(docs, benchmark_df)
    assert [
        row.doc_id
        for row in remove_contaminated_docs(
            docs, benchmark_df, min_item_words=1
        ).collect()
    ] == [2]


def test_handles_empty_documents_and_empty_benchmark(spark):
    assert (
        find_benchmark_matches(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b")])
        ).count()
        == 0
    )
    assert find_benchmark_matches(
        create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    ).collect() == [(1, [])]


def test_query_flags_all_exact_matches_and_few_others_on_sample_data(spark, sample_dir):
    texts, items = (
        dict(
            spark.read.parquet(f"{sample_dir}/{table_name}.parquet")
            .select(id_col, "text")
            .collect()
        )
        for table_name, id_col in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
