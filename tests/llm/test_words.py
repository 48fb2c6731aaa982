import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tickertone.llm.batches import as_strings, blocks
from tickertone.llm.words import Words


@settings(max_examples=200)
@given(
    st.lists(
        st.text("aAbé É1\n\0.-漢\N{GRINNING FACE}\N{COMBINING ACUTE ACCENT}"),
        max_size=5,
    )
)
def test_word_offsets_and_hashes_match_regex_tokenization(texts):
    words = Words(texts)
    expected = [
        (i, match)
        for i, text in enumerate(texts)
        for match in regex.finditer(r"漢|(?:(?!漢)\w)+", text)
    ]
    starts, ends = words.offsets(slice(None), slice(None))
    assert list(zip(words.text_no, starts, ends)) == [
        (i, *match.span()) for i, match in expected
    ]
    tokens = [match[0].lower() for _, match in expected]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_blocks_preserve_all_values_and_isolate_oversized_values():
    texts = pa.array(["abc", None, "", "defghijk", "l", "mn", "op"])
    assert [block.to_pylist() for block in blocks(texts, 4)] == [
        ["abc", None, ""],
        ["defghijk"],
        ["l", "mn"],
        ["op"],
    ]


def test_as_strings_converts_null_to_empty_and_replaces_invalid_utf8():
    # The invalid UTF-8 byte is synthetic test data.
    assert as_strings(pa.array([None, b"a\xffb"]).view(pa.string())) == [
        "",
        "a\N{REPLACEMENT CHARACTER}b",
    ]
