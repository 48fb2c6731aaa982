"""Distill an expensive model's stored predictions into token weights for a lightweight sentiment scorer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numeric import total
from tickertone.functions.text import extract_ascii_words
from tickertone.models.lexicon import WEIGHT_COLUMNS, UNLIMITED_TOKENS
from tickertone.schemas import TONES
from tickertone.sources.tables import write_table
from tickertone.sources.workspace import staged


def learn_token_weights(
    df: DataFrame, text_col: str, label_col: str, path: str, min_texts: int = 1
) -> DataFrame:
    """Fit naive Bayes to ``label_col`` (pos, neg or neu), then write and return the token weights.

    A single aggregation computes each token's document frequency per class, so no iteration is needed and the
    vocabulary stays on the cluster. Every token gets a weight, unless ``min_texts`` is raised to prune rare ones. The
    table's metadata records that training used untruncated texts, so that ``read_lexicon`` scores full texts too.
    """
    tokens = F.explode(
        F.array_distinct(
            F.transform(extract_ascii_words(text_col), lambda word: F.lower(word))
        )
    )
    token_counts_df = (
        df.select(label_col, tokens.alias("token"))
        .groupBy("token")
        .agg(*[F.count_if(F.col(label_col) == name).alias(name) for name in TONES])
        .filter(total([F.col(name) for name in TONES]) >= min_texts)
    )
    with staged(token_counts_df) as staged_df:
        # Laplace (add-one) smoothing keeps the logarithms finite.
        smoothed = [F.col(name) + 1 for name in TONES]
        sums = staged_df.agg(*map(F.sum, smoothed)).first()
        log_probs = [
            F.log(count / F.lit(tone_sum).cast("double"))
            for count, tone_sum in zip(smoothed, sums)
        ]
        mean = total(log_probs) / len(log_probs)
        weights = [
            (log_prob - mean).alias(name)
            for log_prob, name in zip(log_probs, WEIGHT_COLUMNS)
        ]
        return write_table(
            staged_df.select("token", *weights).withMetadata(
                "token", {"max_tokens": UNLIMITED_TOKENS}
            ),
            path,
        )
