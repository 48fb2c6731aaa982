import hashlib
import json
import os
import random
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tests.llm.corpus import create_documents_df, prose
from tickertone.llm import queries
from tickertone.llm.bpe import BytePairCodec
from tickertone.llm.merge_table import MergeTable

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_edge_case_texts():
    rng = random.Random(11)
    parts = [
        *" \t\n\x1c\x85\xa0\u2003\u3000\u200b\u0301",
        *"aAé1'.<|ßİΣ漢\0\N{GRINNING FACE}",
        " ",
        "  ",
    ]
    parts += [
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "the",
        "ing",
        "aaaa",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(2000)]
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts += ["".join(map(chr, rng.sample(code_points, 40))) for _ in range(300)]
    chars = [*map(chr, range(0x530)), *" a" * 200]
    texts += ["".join(rng.choices(chars, k=200)) for _ in range(300)]
    return [
        *texts,
        None,
        "",
        " ",
        "a" * 30_001,
        "".join(rng.choices("abcde", k=60_000)),
        prose(1, 150_000),
        None,
    ]


@pytest.mark.parametrize("seed", range(25))
def test_encoding_and_pair_compatibility_match_reference_on_random_merge_tables(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 25:
        left, right = (tokens[int(len(tokens) * rng.random() ** 2)] for _ in range(2))
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    table = MergeTable(vocabulary, merges, "abc", "")
    reference = models.BPE(vocabulary, merges)

    def reference_encode(word):
        return [token.id for token in reference.tokenize(word)]

    words = tokens + [
        "".join(rng.choices(tokens, k=rng.choice((1, 2, 3, 5, 30)))) for _ in range(400)
    ]
    assert table.encode(words).to_pylist() == list(map(reference_encode, words))
    pairs = list(
        product(
            [
                token_id
                for token, token_id in vocabulary.items()
                if reference_encode(token) == [token_id]
            ],
            repeat=2,
        )
    )
    expected_compatible = [
        reference_encode(tokens[left] + tokens[right]) == [left, right]
        for left, right in pairs
    ]
    assert table.compatible(*np.array(pairs).T).tolist() == expected_compatible


def test_falls_back_to_merging_only_for_words_that_fail_verification(monkeypatch):
    table = MergeTable(
        {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4}, [("b", "c"), ("a", "b")], "abc", ""
    )
    calls, original_merge = [], table._merged_in_step
    monkeypatch.setattr(
        table,
        "_merged_in_step",
        lambda *args: calls.append(args[0].tolist()) or original_merge(*args),
    )
    assert table.encode(["abab", "abc", "bca"]).to_pylist() == [[4, 4], [0, 3], [3, 0]]
    assert calls == [[0, 1, 2]]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_and_decoding_match_reference_tokenizer(spark, name):
    codec = BytePairCodec(tokenizer_path(name))
    reference = Tokenizer.from_file(tokenizer_path(name))
    texts = make_edge_case_texts()
    encoded_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", codec.encode(F.col("text")).alias("ids")
    )
    rows = sorted(
        encoded_df.withColumn("decoded", codec.decode(F.col("ids"))).collect()
    )
    for text, (_, ids, decoded) in zip(texts, rows, strict=True):
        assert ids == reference.encode(text or "", add_special_tokens=False).ids, ascii(
            text
        )
        assert decoded == reference.decode(ids, skip_special_tokens=False)
        assert name != "byte_bpe_50k.json" or decoded == (text or "")

    edge_case_df = spark.createDataFrame(
        [(None,), ([],), ([600, None, -1, 10**6, 700],)], "ids array<int>"
    )
    assert edge_case_df.select(codec.decode(F.col("ids"))).collect() == [
        ("",),
        ("",),
        (reference.decode([600, 700]),),
    ]


def test_rejects_unsupported_tokenizers(tmp_path):
    config = json.loads(Path(tokenizer_path(TOKENIZER_FILES[1])).read_text())
    strip_config = {
        "normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}
    }
    for override, message in (
        ({"model": config["model"] | {"dropout": 0.1}}, "dropout"),
        (strip_config, "at a space"),
    ):
        (tmp_path / "tokenizer.json").write_text(json.dumps(config | override))
        with pytest.raises(ValueError, match=message):
            BytePairCodec(str(tmp_path / "tokenizer.json"))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = queries.tokenize_documents(
        create_documents_df(spark, [(None, None)] * 2), keep_ids=True
    ).collect()
    assert rows == [(None, 0, *[hashlib.sha256().hexdigest()] * 2, [])] * 2
    assert (
        queries.tokenize_documents(
            create_documents_df(spark, []), keep_ids=False
        ).collect()
        == []
    )


def test_token_digests_match_reference_on_sample_data(spark, sample_dir):
    reference = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for doc in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        ids = reference.encode(doc.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert sorted(queries.token_digests(spark, sample_dir).collect()) == sorted(
        expected
    )
