import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    prose,
    reference_connected_components,
)
from tickertone.llm import queries
from tickertone.llm.golay import compute_blocking_keys, find_nearby_codeword_indices
from tickertone.llm.simhash import group_by_simhash, without_near_duplicates


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
    )


def reference_simhash_groups(texts, max_distance):
    fingerprints = [reference_fingerprint(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    return fingerprints, reference_connected_components(
        len(texts),
        [
            (i, j)
            for i, j in pairs
            if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
        ],
    )


def make_near_duplicates(count):
    rng, texts = random.Random(5), []
    for i in range(count):
        words = prose(i % 4, 300).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(300)] = f"changed{rng.random()}"
        texts.append(" ".join(words))
    return texts


def test_golay_cells_have_equal_size_and_vectors_map_to_one_or_six_codewords():
    indices = find_nearby_codeword_indices(np.arange(1 << 23, dtype=np.int32))
    assert set(np.bincount(indices[:, 0])) == {2048}
    assert {len(set(row)) for row in indices[::1009].tolist()} == {1, 6}


@pytest.mark.parametrize("distance", range(9))
def test_fingerprints_within_hamming_distance_share_blocking_key(distance):
    rng = random.Random(distance)
    bit_flips = list(combinations(range(64), 2)) * 3 if distance == 2 else []
    bit_flips += [
        rng.sample(range(64), rng.choice([distance, rng.randint(0, distance)]))
        for _ in range(3000)
    ]
    originals = np.array([rng.getrandbits(64) for _ in bit_flips], np.uint64)
    perturbed = originals ^ np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    keys = [
        compute_blocking_keys(fingerprints.view(np.int64), distance).tolist()
        for fingerprints in (originals, perturbed)
    ]
    assert all(
        set(original_keys) & set(perturbed_keys)
        for original_keys, perturbed_keys in zip(*keys)
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(0, 1024), (2, 1024), (2, 2), (3, 1024), (3, 4)]
)
def test_groups_match_brute_force_for_small_and_oversized_buckets(
    spark, max_distance, bucket_limit
):
    texts = [
        *make_near_duplicates(120),
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "two\x0bwords",
        "É",
        "é",
        "a\N{NO-BREAK SPACE}b c",
    ]
    fingerprints, groups = reference_simhash_groups(texts, max_distance)
    actual = group_by_simhash(
        create_documents_df(spark, enumerate(texts)), 3, max_distance, bucket_limit
    ).collect()
    assert sorted(
        (doc_id, signed_hash % 2**64, group) for doc_id, signed_hash, group in actual
    ) == list(zip(range(999), fingerprints, groups))
    assert max_distance == 0 or 4 < len(set(groups)) < len(set(fingerprints))


def test_fingerprint_does_not_truncate_long_text(spark):
    text = "same old words " * 20_000 + "quite another ending " * 50_000
    assert group_by_simhash(
        create_documents_df(spark, [(1, text)])
    ).first().fingerprint % 2**64 == reference_fingerprint(text)


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    a, b, c, d = map(prose, range(4))
    rows = [
        (7, a),
        (3, a),
        (3, a),
        (3, a.upper()),
        (None, a),
        (3, b),
        (None, c),
        (None, c),
        (9, None),
        (8, ""),
        (7, d),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = without_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, a), (3, b), (None, c), (8, ""), (7, d)]
    assert collect_row_counts(
        deduplicated_df.selectExpr("doc_id", "lower(text)")
    ) == dict.fromkeys(expected, 1)
    assert collect_row_counts(group_by_simhash(docs_df).select("component_id")) == {
        (3,): 6,
        (None,): 2,
        (8,): 2,
        (7,): 1,
    }


def test_empty_table(spark):
    assert (
        group_by_simhash(create_documents_df(spark, [])).count()
        == without_near_duplicates(create_documents_df(spark, [])).count()
        == 0
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    ids, texts = zip(
        *sorted(
            spark.read.parquet(f"{sample_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect()
        )
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[group])
        for doc_id, fingerprint, group in zip(ids, *reference_simhash_groups(texts, 2))
    ]
    assert (
        sorted(queries.near_duplicate_documents(spark, sample_dir).collect())
        == expected
    )


def test_deduplication_shuffles_text_once(spark, sample_dir, capsys):
    deduplicated_df = without_near_duplicates(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated_df.explain("formatted")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*\b(?:record|text)#", capsys.readouterr().out
            )
        )
        == 1
    )
