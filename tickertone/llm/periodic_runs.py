"""Detect and collapse periodic runs of words, which are typical of degenerate generated text and spam.

In a run of period q, many words equal the word q positions later. A sampling grid whose stride grows with q therefore
hits every run, and the total number of sample points is a harmonic sum. Longest common extension (LCE) queries in both
directions from a sample point give the run's boundaries.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import (
    to_utf8_bytes,
    map_blocks,
    sizes_to_offsets,
    iter_range_chunks,
)
from tickertone.llm.difference_cover import LongestCommonExtensionIndex
from tickertone.schemas import require_columns

_RUN_TYPE = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_dropped": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
        "collapsed": pa.string(),
    }
)
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def find_periodic_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Find all periodic runs in each document (``doc_id``, ``text``) and return them with the collapsed text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal sequence of at least
    ``min_words`` words that contains its smallest period at least ``min_repeats`` times. Returns ``doc_id``,
    ``n_words``, ``n_dropped``, ``runs`` (``start``, ``length`` and ``period``, sorted by start and then period) and
    ``collapsed``: the space-joined words that remain after dropping all but the first period of each run. Runs may
    overlap or nest, and there is no limit on the period length.

    No shuffle is required. Each text is processed whole, using about 150 bytes of memory per word. Null and blank
    texts have no runs and collapse to an empty string. Duplicate rows and null ids are preserved, extra columns are
    dropped, and empty input produces empty output.
    """
    _validate_inputs(docs, min_repeats)

    def analyse_batch(texts: pa.Array) -> pa.Array:
        return _analyse_texts(texts, min_words, min_repeats)

    findings = map_blocks(
        F.col("text").cast("string"), analyse_batch, _RESULT_TYPE, "find_periodic_runs"
    )
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id", "findings.*"
    )


def collapse_repetitions(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Collapse each run found by ``find_periodic_runs`` to its first period, preserving the text's formatting.

    A word is removed along with its leading whitespace, so other line breaks and indentation are preserved, and a text
    without runs stays byte-identical. Null texts stay null. All rows are kept and other columns are unchanged.
    """
    _validate_inputs(docs, min_repeats)

    def collapse_batch(texts: pa.Array) -> pa.Array:
        runs = _analyse_texts(texts, min_words, min_repeats).field("runs")
        has_runs = pc.greater(runs.value_lengths(), 0)
        collapsed = pa.array(
            map(
                _collapse_runs,
                to_utf8_bytes(texts.filter(has_runs)),
                runs.filter(has_runs).to_pylist(),
            ),
            pa.binary(),
        )
        return pc.replace_with_mask(texts.cast(pa.binary()), has_runs, collapsed).view(
            pa.string()
        )

    return docs.withColumn(
        "text",
        map_blocks(
            F.col("text").cast("string"),
            collapse_batch,
            pa.string(),
            "cut_periodic_runs",
        ),
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio, or null if there are none. Ties go to the first."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def _validate_inputs(docs: DataFrame, min_repeats: int) -> None:
    require_columns(docs, ["doc_id", "text"], "documents")
    if min_repeats < 2:
        raise ValueError("a run must hold its period at least twice")


def _collapse_runs(text: bytes, runs: list[dict[str, int]]) -> bytes:
    text_bytes = np.frombuffer(text, np.uint8)
    is_whitespace = _IS_WHITESPACE[text_bytes]
    keep_mask = np.ones(len(text_bytes), bool)
    word_ends = np.flatnonzero(~is_whitespace & np.append(is_whitespace[1:], True)) + 1
    for run in runs:
        keep_mask[
            word_ends[run["start"] + run["period"] - 1] : word_ends[
                run["start"] + run["length"] - 1
            ]
        ] = False
    return text_bytes[keep_mask].tobytes()


def _analyse_texts(texts: pa.Array, min_words: int, min_repeats: int) -> pa.StructArray:
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word)
    text_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_counts = np.bincount(text_idx, minlength=len(texts))

    # Concatenate the texts, each followed by a unique sentinel so that no LCE query crosses a text boundary.
    offsets = sizes_to_offsets(word_counts + 1)
    positions = np.arange(len(words)) + text_idx
    symbols = len(words) + np.arange(offsets[-1])
    symbols[positions] = words.dictionary_encode().indices.to_numpy()
    starts, ends, periods = _find_runs(
        symbols, offsets[:-1], word_counts, min_words, min_repeats
    )

    open_counts, close_counts = (
        np.bincount(boundaries, minlength=len(symbols))
        for boundaries in (starts + periods, ends)
    )
    keep_mask = np.cumsum(open_counts - close_counts)[positions] == 0
    retained_counts = np.bincount(text_idx[keep_mask], minlength=len(texts))
    retained_words = pa.ListArray.from_arrays(
        sizes_to_offsets(retained_counts), words.filter(keep_mask).cast(pa.string())
    )

    run_offsets = np.searchsorted(starts, offsets)
    relative_starts = starts - np.repeat(offsets[:-1], np.diff(run_offsets))
    runs = pa.ListArray.from_arrays(
        run_offsets,
        pa.StructArray.from_arrays(
            [relative_starts, ends - starts, periods], type=_RUN_TYPE
        ),
    )
    columns = [
        word_counts,
        word_counts - retained_counts,
        runs,
        pc.binary_join(retained_words, " "),
    ]
    return pa.StructArray.from_arrays(columns, type=_RESULT_TYPE)


def _find_runs(
    symbols: np.ndarray,
    offsets: np.ndarray,
    word_counts: np.ndarray,
    min_words: int,
    min_repeats: int,
) -> np.ndarray:
    """Return run starts, ends and periods as three rows. Each text spans ``word_counts`` symbols from its offset."""
    forward_lce = LongestCommonExtensionIndex(symbols)
    backward_lce = LongestCommonExtensionIndex(symbols[::-1])
    max_periods = np.where(word_counts >= min_words, word_counts // min_repeats, 0)
    run_chunks = [np.empty((3, 0), np.int64)]
    for text_idx, periods in iter_range_chunks(
        np.ones_like(word_counts), max_periods + 1
    ):
        # In the shortest valid run for a period, this many consecutive words equal the word one period later.
        strides = np.maximum(min_words, min_repeats * periods) - periods
        for grid_idx, step in iter_range_chunks(
            np.ones_like(periods), (word_counts[text_idx] - periods) // strides + 1
        ):
            period = periods[grid_idx]
            stride = strides[grid_idx]
            point = offsets[text_idx[grid_idx]] + step * stride - 1
            is_match = symbols[point] == symbols[point + period]
            point = point[is_match]
            period = period[is_match]
            stride = stride[is_match]
            forward_len = forward_lce(point, point + period)
            backward_len = backward_lce(
                len(symbols) - point, len(symbols) - point - period
            )
            is_first_point_of_run = (backward_len + forward_len >= stride) & (
                backward_len < stride
            )
            run_chunks.append(
                np.stack([point - backward_len, point + period + forward_len, period])[
                    :, is_first_point_of_run
                ]
            )

    # Deduplicate by (start, end): a run is also detected at multiples of its period (Fine and Wilf, 1965).
    # Periods were tried in ascending order, so the first occurrence has the smallest period. Of two runs with the
    # same start, the shorter has the smaller period, so the result is also sorted by (start, period).
    runs = np.concatenate(run_chunks, axis=1)
    return runs[:, np.unique(runs[0] * len(symbols) + runs[1], return_index=True)[1]]
