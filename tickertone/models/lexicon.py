"""Linear sentiment model: each occurrence of a vocabulary token adds its three weights to the logits."""

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import extract_ascii_words
from tickertone.limits import TooManyRowsError
from tickertone.models.inference import model_udf, tone_probabilities
from tickertone.operators.skew import join_skewed
from tickertone.schemas import (
    LOGITS,
    TOKEN_WEIGHTS,
    TONES,
    to_ddl,
    double_fields,
    require_columns,
)

MAX_TOKENS = 512
"""Maximum input length in tokens. As with a transformer, longer texts are truncated."""

UNLIMITED_TOKENS = 2**31 - 2
"""A token limit large enough to disable truncation."""

INITIAL_LOGITS = (0.0, 0.0, 1.0)
WEIGHT_COLUMNS = tuple(f"{tone}_weight" for tone in TONES)

MAX_BROADCAST_TOKENS = 200_000
"""Maximum vocabulary size (about 8 MB) to broadcast to every task."""

_TOKEN_BYTES = (string.ascii_letters + string.digits).encode()
# Lower-cases token bytes and maps all other bytes, including those of non-ASCII characters, to spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte in _TOKEN_BYTES else ord(" ") for byte in range(256)
).lower()


class LexiconScorer:
    """Scores texts with a table of token weights.

    A vocabulary of up to ``shipped_tokens`` entries is broadcast, so tasks score Arrow batches without a shuffle,
    about four times as fast as exploding and joining the tokens. Larger vocabularies fall back to the join.
    """

    def __init__(
        self,
        weights: DataFrame,
        max_tokens: int = MAX_TOKENS,
        shipped_tokens: int = MAX_BROADCAST_TOKENS,
    ):
        require_columns(weights, TOKEN_WEIGHTS, "token weights")
        self.max_tokens = max_tokens
        self._shipped_tokens = shipped_tokens
        self._weights = weights.select(*TOKEN_WEIGHTS)
        head = self._weights.limit(shipped_tokens + 1).toArrow()
        self._vocabulary = (
            head.combine_chunks() if head.num_rows <= shipped_tokens else None
        )

    def with_logits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the three logits, ``tokens_used``, and a ``truncated`` flag for texts longer than ``max_tokens``."""
        scored_df = (
            self._joined(df, text_col)
            if self._vocabulary is None
            else self._shipped(df, text_col)
        )
        tokens_seen = F.col("_scores.tokens_seen")
        output_columns = {
            **{name: F.col(f"_scores.{name}") for name in LOGITS},
            "tokens_used": F.least(tokens_seen, F.lit(self.max_tokens)),
            "truncated": tokens_seen > self.max_tokens,
        }
        return scored_df.withColumns(output_columns).drop("_scores")

    def register(self, name: str) -> None:
        """Register ``name(text)`` as a Spark SQL UDF that returns a struct of ``pos``, ``neg`` and ``neu``.

        A UDF cannot join, so the vocabulary must fit the broadcast limit. Increase ``shipped_tokens`` if it does not.
        """
        vocabulary = self._travelling_vocabulary("a SQL function")
        max_tokens = self.max_tokens

        @F.arrow_udf(to_ddl(double_fields(TONES)))
        def sentiment(texts: pa.Array) -> pa.Array:
            return tone_probabilities(_score_batch(texts, vocabulary, max_tokens)[0])

        self._weights.sparkSession.udf.register(name, sentiment)

    def classifier(
        self, output_order: Sequence[str] = TONES
    ) -> Callable[[list[str]], np.ndarray]:
        """Return a function that maps texts to rows of logits, as a drop-in replacement for a pretrained model."""
        vocabulary = self._travelling_vocabulary("a classifier")
        max_tokens = self.max_tokens
        tone_indices = [TONES.index(tone) for tone in output_order]
        return lambda texts: _score_batch(
            pa.array(texts, pa.string()), vocabulary, max_tokens
        )[0][tone_indices].T

    def _travelling_vocabulary(self, usage: str) -> pa.Table:
        if self._vocabulary is None:
            raise TooManyRowsError(f"tokens in {usage}", self._shipped_tokens)
        return self._vocabulary

    def _shipped(self, df: DataFrame, text_col: str) -> DataFrame:
        vocabulary = self._vocabulary
        max_tokens = self.max_tokens

        @model_udf(to_ddl({**double_fields(LOGITS), "tokens_seen": "int"}))
        def lexicon_logits(texts: pa.Array) -> pa.Array:
            logits, tokens_seen = _score_batch(texts, vocabulary, max_tokens)
            return pa.StructArray.from_arrays(
                [*logits, tokens_seen], [*LOGITS, "tokens_seen"]
            )

        return df.withColumn("_scores", lexicon_logits(text_col))

    def _joined(self, df: DataFrame, text_col: str) -> DataFrame:
        """Score each distinct text by joining its tokens to the weights. AQE handles skewed tokens and texts."""
        keyed_df = df.withColumn(
            "_text_key", F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256))
        )
        words = F.posexplode_outer(
            F.slice(extract_ascii_words(text_col), 1, self.max_tokens + 1)
        ).alias("index", "word")
        within_limit = F.col("index") < self.max_tokens
        logits = [
            (
                bias
                + F.coalesce(F.sum(F.when(within_limit, F.col(weight_col))), F.lit(0.0))
            ).alias(name)
            for name, weight_col, bias in zip(LOGITS, WEIGHT_COLUMNS, INITIAL_LOGITS)
        ]
        scores_df = (
            keyed_df.select("_text_key", text_col)
            .distinct()
            .select("_text_key", words)
            .join(self._weights, F.lower("word") == F.col("token"), "left")
            .groupBy("_text_key")
            .agg(
                F.struct(
                    *logits, F.count("word").cast("int").alias("tokens_seen")
                ).alias("_scores")
            )
        )
        return join_skewed(keyed_df, scores_df, ["_text_key"]).select(
            *df.columns, "_scores"
        )


def _score_batch(
    texts: pa.Array, vocabulary: pa.Table, max_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logits (one row per tone) and each text's token count, capped at ``max_tokens + 1``."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    normalised_data = pa.py_buffer(bytes(data or b"").translate(_NORMALISATION_TABLE))
    normalised = pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets, normalised_data], offset=texts.offset
    )
    trimmed = pc.ascii_trim_whitespace(normalised)
    # An empty text yields one empty element, and any text past the token limit remains a single unsplit element.
    tokens = pc.ascii_split_whitespace(trimmed, max_splits=max_tokens)
    token_offsets = tokens.offsets.to_numpy()
    tokens_seen = np.diff(token_offsets) - (pc.binary_length(trimmed).to_numpy() == 0)

    unknown_id = vocabulary.num_rows
    token_ids = np.array(
        pc.index_in(tokens.flatten(), vocabulary["token"]).fill_null(unknown_id),
        np.intp,
    )
    token_ids[token_offsets[1:][tokens_seen > max_tokens] - 1] = unknown_id
    logits = [
        bias
        + np.add.reduceat(
            np.append(vocabulary[weight_col], 0.0)[token_ids], token_offsets[:-1]
        )
        for weight_col, bias in zip(WEIGHT_COLUMNS, INITIAL_LOGITS)
    ]
    return np.array(logits), tokens_seen
