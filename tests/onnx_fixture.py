"""A minimal synthetic classifier for tests, with the same inputs and outputs as an exported BERT model.

It sums the token and segment embeddings after applying the attention mask. The protobuf is encoded manually so that
the tests do not depend on an ONNX authoring package.
"""

import re
from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers, processors

_FLOAT, _INT64 = 1, 7
_SEPARATOR_PATTERN = "[^A-Za-z]+"
# Padding and the second segment have distinct weights so that an incorrect mask or token type IDs change the logits.
_TOKEN_EMBEDDINGS = {
    "[PAD]": (9, 0, 0),
    "[UNK]": (0, 0, 1 / 64),
    "[CLS]": (0.5, 0, 1),
    "[SEP]": (0, 0.25, 0),
    "gain": (1 / 8, -1 / 16, 0),
    "loss": (-1 / 16, 1 / 8, 0),
}
_SEGMENT_EMBEDDINGS = ((0, 1 / 128, 0), (0, 9, 0))


def expected_logits(text: str | None) -> np.ndarray:
    tokens = [
        word if word in _TOKEN_EMBEDDINGS else "[UNK]"
        for word in re.sub(_SEPARATOR_PATTERN, " ", text or "").lower().split()
    ]
    return (
        np.array(
            [_TOKEN_EMBEDDINGS[token] for token in ("[CLS]", *tokens[:510], "[SEP]")]
        )
        + _SEGMENT_EMBEDDINGS[0]
    ).sum(axis=0)


def export_model(output_dir: Path) -> str:
    vocab = {token: token_id for token_id, token in enumerate(_TOKEN_EMBEDDINGS)}
    tokenizer = Tokenizer(models.WordLevel(vocab, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Replace(Regex(_SEPARATOR_PATTERN), " "), normalizers.Lowercase()]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.BertProcessing(
        *[(token, vocab[token]) for token in ("[SEP]", "[CLS]")]
    )
    tokenizer.save(str(output_dir / "tokenizer.json"))
    (output_dir / "model.onnx").write_bytes(_model())
    return str(output_dir)


def _model() -> bytes:
    nodes = [
        _encode_node("Gather", ["tokens", "input_ids"], "of_tokens"),
        _encode_node("Gather", ["segments", "token_type_ids"], "of_segments"),
        _encode_node("Add", ["of_tokens", "of_segments"], "embedded"),
        _encode_node(
            "Cast", ["attention_mask"], "mask", _encode_attribute("to", _FLOAT)
        ),
        _encode_node("Unsqueeze", ["mask", "last_axis"], "mask_column"),
        _encode_node("Mul", ["embedded", "mask_column"], "masked"),
        _encode_node(
            "ReduceSum",
            ["masked", "token_axis"],
            "logits",
            _encode_attribute("keepdims", 0),
        ),
    ]
    initializers = {
        "tokens": np.float32(list(_TOKEN_EMBEDDINGS.values())),
        "segments": np.float32(_SEGMENT_EMBEDDINGS),
    }
    initializers |= {"last_axis": np.int64([2]), "token_axis": np.int64([1])}
    graph = b"".join(
        [
            *[_encode_field(1, node) for node in nodes],
            _encode_field(2, "fixture"),
            *[
                _encode_field(5, _encode_tensor(name, values))
                for name, values in initializers.items()
            ],
            *[
                _encode_field(11, _encode_value_info(name, _INT64))
                for name in ("input_ids", "attention_mask", "token_type_ids")
            ],
            _encode_field(12, _encode_value_info("logits", _FLOAT)),
        ]
    )
    return (
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 17))
    )


def _encode_node(
    op_type: str, inputs: list[str], output: str, attributes: bytes = b""
) -> bytes:
    return (
        b"".join(_encode_field(1, name) for name in inputs)
        + _encode_field(2, output)
        + _encode_field(4, op_type)
        + attributes
    )


def _encode_attribute(name: str, value: int) -> bytes:
    return _encode_field(
        5, _encode_field(1, name) + _encode_field(3, value) + _encode_field(20, 2)
    )


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    data_type = _FLOAT if values.dtype == np.float32 else _INT64
    shape = b"".join(_encode_field(1, size) for size in values.shape)
    return (
        shape
        + _encode_field(2, data_type)
        + _encode_field(8, name)
        + _encode_field(9, values.tobytes())
    )


def _encode_value_info(name: str, data_type: int) -> bytes:
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, data_type))
    )


def _encode_field(field_number: int, value: int | str | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
