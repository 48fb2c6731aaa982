"""Helpers for running model inference as Arrow UDFs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.schemas import TONES


def model_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Return a decorator for an Arrow UDF that is evaluated once per row, however often its result is referenced.

    Catalyst treats Python UDFs as cheap and inlines them into every expression and filter that reads their result;
    a softmax on top of a ``distinct`` produces dozens of copies. Marking the UDF nondeterministic prevents this.
    It also blocks predicate pushdown past the UDF, so filter before scoring.
    """
    return lambda function: F.arrow_udf(function, return_type).asNondeterministic()


def tone_probabilities(logits: np.ndarray) -> pa.StructArray:
    """Apply softmax to ``logits``, which has one row per tone."""
    exp_logits = np.exp(logits - logits.max(axis=0))
    return pa.StructArray.from_arrays(list(exp_logits / exp_logits.sum(axis=0)), TONES)
