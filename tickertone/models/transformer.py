"""Sentiment scoring with a user-supplied pretrained language model."""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.models.inference import model_udf, tone_probabilities
from tickertone.schemas import LOGITS, TONES, to_ddl, double_fields
from tickertone.sources.files import exists, size_in_bytes

BATCH_SIZE = 32
MAX_TOKENS = 512
LARGEST_MODEL_BYTES = 1000 << 20

Classifier = Callable[[list[str]], np.ndarray]
"""Maps a batch of texts to logits of shape ``(len(texts), 3)``."""

# ONNX Runtime execution providers for the two most common devices.
_PROVIDERS = {"cpu": "CPUExecutionProvider", "cuda": "CUDAExecutionProvider"}
# Model runtimes share no out-of-memory exception class, so match on the error message.
_OUT_OF_MEMORY = re.compile("out of memory|failed to allocate|bad.alloc", re.IGNORECASE)
_MODEL = "model.onnx"
_TOKENIZER = "tokenizer.json"
_CONFIG = "config.json"


class BatchScorer:
    """Runs batched classifier inference on the executors. ``output_order`` gives the label of each model output.

    Each Python worker calls ``load`` lazily and caches the classifier for all later tasks and jobs that use this
    scorer. Within an Arrow batch, texts are deduplicated and batched by length to minimize padding. If the model runs
    out of memory, the batch size is halved for the failed texts and all longer ones; the task fails only if a single
    text does not fit.
    """

    def __init__(
        self,
        load: Callable[[], Classifier],
        batch_size: int = BATCH_SIZE,
        output_order: Sequence[str] = TONES,
    ):
        if sorted(output_order) != sorted(TONES) or batch_size < 1:
            raise ValueError(
                f"the outputs must be {', '.join(TONES)} in some order, and the batch size positive"
            )
        self._load = load
        self._batch_size = batch_size
        self._columns = [list(output_order).index(tone) for tone in TONES]
        self._cache_key = uuid.uuid4()

    def with_logits(self, rows: DataFrame, text: str) -> DataFrame:
        @model_udf(to_ddl(double_fields(LOGITS)))
        def model_logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for logits in self._logits(batches):
                yield pa.StructArray.from_arrays(list(logits), LOGITS)

        scored_df = rows.withColumn("_logits", model_logits(text))
        return scored_df.withColumns(
            {name: F.col(f"_logits.{name}") for name in LOGITS}
        ).drop("_logits")

    def register(self, name: str) -> None:
        """Register the SQL UDF ``name(text)`` in the active session. It returns a ``pos``/``neg``/``neu`` struct."""

        @F.arrow_udf(to_ddl(double_fields(TONES)))
        def sentiment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(tone_probabilities, self._logits(batches))

        SparkSession.active().udf.register(name, sentiment)

    def _logits(self, batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the logits of each Arrow batch, with one row per tone."""
        for texts in batches:
            encoded = texts.fill_null("").dictionary_encode()
            unique_texts = encoded.dictionary.to_pylist()
            length_order = np.argsort(
                [len(text) for text in unique_texts], kind="stable"
            )
            logits = np.empty((len(unique_texts), len(LOGITS)))
            start, batch_size = 0, self._batch_size
            while start < len(unique_texts):
                indices, classifier = (
                    length_order[start : start + batch_size],
                    self._classifier(),
                )
                try:
                    logits[indices] = self._classify(
                        classifier, [unique_texts[index] for index in indices]
                    )
                    start += batch_size
                except Exception as error:
                    if len(indices) == 1 or not (
                        isinstance(error, MemoryError)
                        or _OUT_OF_MEMORY.search(str(error))
                    ):
                        raise
                    batch_size = len(indices) // 2
            yield logits[encoded.indices.to_numpy()].T

    def _classifier(self) -> Classifier:
        # This package is shipped again with every task, so only a cache inside PySpark itself persists across tasks.
        classifier = ModelCache.get(self._cache_key)
        if classifier is None:
            ModelCache.add(self._cache_key, classifier := self._load())
        return classifier

    def _classify(self, classifier: Classifier, texts: list[str]) -> np.ndarray:
        logits = np.asarray(classifier(texts), np.float64)
        if logits.shape != (len(texts), len(TONES)) or not np.isfinite(logits).all():
            raise ValueError(
                f"the model must give three finite logits for each of {len(texts)} texts, not {logits!r}"
            )
        return logits[:, self._columns]


def create_onnx_scorer(
    spark: SparkSession,
    model_dir: str,
    output_order: Sequence[str] | None = None,
    batch_size: int = BATCH_SIZE,
    max_tokens: int = MAX_TOKENS,
    device: str | None = None,
    installed: bool = False,
) -> BatchScorer:
    """A scorer for a folder with ``model.onnx`` and ``tokenizer.json``, as sequence classifiers are exported.

    ``output_order`` names the model's outputs, and defaults to the ``declared_order`` of the folder's ``config.json``.
    ``execution_providers`` says what ``device`` can be. Executors need the ``onnxruntime`` and ``tokenizers`` packages.

    The files are broadcast after a check of their size. If the folder is ``installed`` at this path on every executor,
    they open it there instead, so the model may have any size and keep its weights in files beside it.
    """
    if installed:
        broadcast_files = None
    else:
        names = [
            _MODEL,
            _TOKENIZER,
            *[_CONFIG] * exists(spark, f"{model_dir}/{_CONFIG}"),
        ]
        broadcast_files = spark.sparkContext.broadcast(
            {name: _read_bytes(spark, f"{model_dir}/{name}") for name in names}
        )

    def load_classifier() -> Classifier:
        import onnxruntime
        import tokenizers

        model_files = (
            _load_installed_files(Path(model_dir))
            if installed
            else broadcast_files.value
        )
        label_order = (
            TONES if output_order else parse_label_order(model_files.get(_CONFIG))
        )
        tone_indices = [label_order.index(tone) for tone in TONES]
        task = TaskContext.get()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = task.cpus()
        gpus = task.resources()["gpu"].addresses if "gpu" in task.resources() else []
        providers = execution_providers(
            device, onnxruntime.get_available_providers(), gpus
        )
        session = onnxruntime.InferenceSession(
            model_files[_MODEL], options, providers=providers
        )
        if device and providers[0][0] not in session.get_providers():
            raise ValueError(
                f"the device {device} could not be started on this executor"
            )
        tokenizer = tokenizers.Tokenizer.from_buffer(model_files[_TOKENIZER])
        tokenizer.enable_truncation(max_tokens)
        tokenizer.enable_padding(**{**(tokenizer.padding or {}), "length": None})
        fields = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }
        input_names = [model_input.name for model_input in session.get_inputs()]

        def classify(texts: list[str]) -> np.ndarray:
            encodings = tokenizer.encode_batch_fast(texts)
            inputs = {
                name: np.array(
                    [getattr(enc, fields[name]) for enc in encodings], np.int64
                )
                for name in input_names
            }
            logits = session.run(None, inputs)[0]
            return (
                logits[:, tone_indices] if logits.shape[1:] == (len(TONES),) else logits
            )

        return classify

    return BatchScorer(load_classifier, batch_size, output_order or TONES)


def parse_label_order(config: bytes | None) -> tuple[str, ...]:
    """Parse the tone order from a model config's ``id2label``, since it varies between published models.

    Defaults to positive, negative, neutral if the labels are missing or are placeholders such as ``LABEL_0``.
    """
    id2label = json.loads(config or "{}").get("id2label") or {}
    names = [str(id2label[label_id]).lower() for label_id in sorted(id2label, key=int)]
    if all(name.startswith("label_") for name in names):
        return tuple(TONES)
    order = tuple(name[:3] for name in names)
    if sorted(order) != sorted(TONES):
        raise ValueError(
            f"the model's labels {', '.join(names)} are not the three tones; name its output order"
        )
    return order


def execution_providers(
    device: str | None, installed: Sequence[str], gpus: Sequence[str]
) -> list[tuple[str, dict]]:
    """Return the ONNX Runtime providers for ``device``: ``cpu``, ``cuda``, ``cuda:N`` or a provider name.

    Defaults to a GPU if the runtime supports one, otherwise the CPU. Without a device ID, uses the first of the
    ``gpus`` that Spark assigned to the task. Raises ``ValueError`` if the requested provider is unavailable.
    """
    device_type, _, device_id = (
        device or ("cuda" if _PROVIDERS["cuda"] in installed else "cpu")
    ).partition(":")
    provider = _PROVIDERS.get(device_type, device_type)
    if provider not in installed:
        raise ValueError(
            f"the device {device} is not among this executor's: {', '.join(installed)}"
        )
    options = (
        {"device_id": int(device_id or next(iter(gpus), 0))}
        if provider == _PROVIDERS["cuda"]
        else {}
    )
    # Fall back to the CPU for operators that the device does not support.
    return list({provider: options, _PROVIDERS["cpu"]: {}}.items())


def _load_installed_files(model_dir: Path) -> dict[str, bytes | str]:
    """Read the tokenizer and config. The model is returned as a path so the runtime can find external weights."""
    names = [_TOKENIZER, *[_CONFIG] * (model_dir / _CONFIG).exists()]
    return {
        _MODEL: str(model_dir / _MODEL),
        **{name: (model_dir / name).read_bytes() for name in names},
    }


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    size = size_in_bytes(spark, path)
    if size > LARGEST_MODEL_BYTES:
        raise ValueError(
            f"{path} has {size:,} bytes, too many to broadcast; load it on the executors with BatchScorer"
        )
    return bytes(
        spark.read.format("binaryFile").load(path).select("content").first()[0]
    )
