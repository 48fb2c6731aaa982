"""BPE encoding and decoding of text columns, matching the output of the ``tokenizers`` library."""

import json
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickertone.llm.batches import as_strings, blocks, map_blocks, sizes_to_offsets
from tickertone.llm.merge_table import MergeTable
from tickertone.llm.word_splitter import WordSplitter

_MAX_SHARED_BYTES = 32 << 20
"""Deduplication block size in bytes. Each distinct chunk and word is encoded once per block."""


class BytePairCodec:
    """Encodes and decodes with a byte-level BPE vocabulary in the format of ``tokenizer.json``.

    The file is read where the application starts and travels with the tasks. ``WordSplitter`` turns text into
    words, and ``MergeTable`` turns words into tokens. No special tokens are added, those in the text are
    recognised, and nothing is truncated or padded. A null text or list is treated as an empty one. A task's memory
    is bounded by a fixed amount plus a multiple of its longest text. A file that needs more is refused.
    Of equal merges in a word, the leftmost comes first. These are functions of one column, so repeated rows are
    encoded alike, other columns are not touched, and an empty table stays empty.
    """

    def __init__(self, tokenizer_path: str):
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        settings = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _validate_bpe_settings(settings)
        model = settings["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        alphabet = "".join(ByteLevel.alphabet())
        word_suffix = model.get("end_of_word_suffix") or ""
        self._table = MergeTable(model["vocab"], merges, alphabet, word_suffix)

        special_tokens = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        self._splitter = WordSplitter(tokenizer, special_tokens)
        self._decoder = tokenizer.decoder
        self._special_numbers = {
            content: index for index, content in enumerate(special_tokens)
        }
        self._special_ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], pa.list_(pa.int32())
        )
        longest_first = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({longest_first or '(?!)'})")
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | special_tokens).items()
        }
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

    def encode(self, text: Column) -> Column:
        """Encode a text column as arrays of token ids."""

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded(batches)

        return bpe_encode(text.cast("string"))

    def decode(self, token_ids: Column) -> Column:
        """Decode arrays of token ids to text, keeping special tokens and skipping null or unknown ids."""
        return map_blocks(
            token_ids.cast("array<int>"), self._decoded, pa.string(), "bpe_decode"
        )

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in a single UDF pass, returning a struct of ``token_ids`` and ``decoded``."""

        @F.arrow_udf("token_ids array<int>, decoded string")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for token_ids in self._encoded(batches):
                yield pa.StructArray.from_arrays(
                    [token_ids, self._decoded(token_ids)], ["token_ids", "decoded"]
                )

        return bpe_round_trip(text.cast("string"))

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for texts in (
            block for batch in batches for block in blocks(batch, _MAX_SHARED_BYTES)
        ):
            chunk_indices, distinct_chunks = self._splitter.chunks(texts)
            chunk_token_ids = self._encode_chunks(distinct_chunks)
            for index_block in blocks(chunk_indices, 1 << 17):
                yield _expand_list_elements(index_block, chunk_token_ids)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        word_to_index = {}
        word_indices = array("i")
        offsets = array("i", [0])
        first_word_index = len(self._special_numbers)
        for chunk in (chunk for block in blocks(chunks) for chunk in as_strings(block)):
            for position, segment in enumerate(self._special_pattern.split(chunk)):
                if position % 2:
                    word_indices.append(self._special_numbers[segment])
                    continue
                for word in self._splitter.words(segment):
                    word_indices.append(
                        word_to_index.setdefault(
                            word, first_word_index + len(word_to_index)
                        )
                    )
            offsets.append(len(word_indices))
        words = pa.array(word_to_index.keys(), pa.large_string())
        word_to_index.clear()
        word_token_ids = [
            self._table.encode(block.to_pylist()) for block in blocks(words, 1 << 17)
        ]
        chunk_words = pa.ListArray.from_arrays(
            np.asarray(offsets), np.asarray(word_indices)
        )
        return _expand_list_elements(
            chunk_words, pa.concat_arrays([self._special_ids, *word_token_ids])
        )

    def _decoded(self, token_ids: pa.ListArray) -> pa.Array:
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        flat_tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        offsets = sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        if flat_tokens.null_count:
            offsets = sizes_to_offsets(
                flat_tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        tokens = pa.ListArray.from_arrays(offsets, flat_tokens.drop_null())
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self._decoder.decode, tokens.to_pylist()), pa.string())


def _validate_bpe_settings(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model.get("type") != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("the tokenizer must be a byte-level BPE")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in settings["added_tokens"]:
        unsupported += [
            name for name in ("single_word", "lstrip", "rstrip") if token[name]
        ]
        unsupported += (
            ["normalized"] if token["normalized"] and settings["normalizer"] else []
        )
    if unsupported:
        raise ValueError(
            f"the tokenizer uses options that are not supported: {', '.join(sorted(set(unsupported)))}"
        )


def _expand_list_elements(
    index_lists: pa.ListArray, replacements: pa.ListArray
) -> pa.ListArray:
    """Replace every index ``i`` in each list with the elements of ``replacements[i]``."""
    gathered = replacements.take(index_lists.flatten())
    return pa.ListArray.from_arrays(
        gathered.offsets.take(sizes_to_offsets(index_lists.value_lengths().to_numpy())),
        gathered.values,
    )
