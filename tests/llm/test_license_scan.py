import random
import re
from functools import cache
from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, prose
from tickertone.llm import queries
from tickertone.llm.license_scan import scan_licenses
from tickertone.llm.license_texts import PHRASES, TEMPLATES
from tickertone.llm.suffix_automaton import SuffixAutomaton

MIT = TEMPLATES[0][1]


def plain_mentions(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(label, phrase.split()) for label, phrase in PHRASES]
    mentions = [
        (label, i)
        for i in range(len(words))
        for label, tokens in phrases
        if words[i : i + len(tokens)] == tokens
    ]
    return len(words), mentions


def run_license_scan(spark, texts, **options):
    return sorted(
        scan_licenses(create_documents_df(spark, enumerate(texts)), **options).collect()
    )


@settings(max_examples=300)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_and_occurrences_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        suffix_lengths = {
            (i, stop): max(
                size
                for size in range(stop + 1)
                if text[:end].endswith(sequence[stop - size : stop])
            )
            for i, sequence in enumerate(sequences)
            for stop in range(1, len(sequence) + 1)
        }
        assert length == max(suffix_lengths.values(), default=0)
        assert automaton.occurrences(state, length, 2) == {
            pos: size for pos, size in suffix_lengths.items() if size >= 2
        }


def test_each_template_matches_fully_with_only_its_own_label(spark):
    texts = [
        f"É {prose(i, 20)}\n{template.upper()}\n{prose(-i, 20)}"
        for i, (_, template) in enumerate(TEMPLATES)
    ]
    for row, text, (label, template) in zip(
        run_license_scan(spark, texts), texts, TEMPLATES, strict=True
    ):
        assert [(span.label, span.coverage) for span in row.spans] == [(label, 1.0)]
        assert text[
            row.spans[0].start : row.spans[0].end
        ] == template.upper().strip().rstrip(".")


def test_matches_chain_across_edits_but_not_reordering_or_large_gaps(spark):
    words = MIT.split()
    segments = [" ".join(part) for part in (words[:30], words[30:60], words[60:])]
    edited = "\n# ".join(
        word if i % 15 else "Acme Works" for i, word in enumerate(words)
    )
    texts = [
        edited,
        " ".join(segments[::-1]),
        f" {prose(1, 50)} ".join(segments),
        f"{MIT} {prose(2)} {MIT}",
    ]
    actual = [
        [(span.label, round(span.coverage, 1)) for span in row.spans]
        for row in run_license_scan(spark, texts)
    ]
    assert actual == [[("mit", 0.9)], [], [], [("mit", 1.0)] * 2]


def most_chained_words(template, text, min_match, max_gap):
    """Return the most words covered by any ordered chain of maximal matches.

    Each match must advance in both the text and the template, leaving gaps of at most `max_gap` words.
    """
    matches = [
        (start, template_start, size)
        for start in range(len(text))
        for template_start in range(len(template))
        if (size := len(commonprefix([text[start:], template[template_start:]])))
        >= min_match
        and not (
            start and template_start and text[start - 1] == template[template_start - 1]
        )
    ]

    @cache
    def max_gain_after(start, template_start, size):
        max_gain = 0
        end = start + size
        template_end = template_start + size
        for next_start, next_template_start, next_size in matches:
            gaps = next_start - end, next_template_start - template_end
            if (
                next_start >= start
                and max(gaps) <= max_gap
                and (gain := next_size + min(0, *gaps)) > 0
            ):
                max_gain = max(
                    max_gain,
                    gain + max_gain_after(next_start, next_template_start, next_size),
                )
        return max_gain

    return max((match[2] + max_gain_after(*match) for match in matches), default=0)


def test_best_chain_matches_exhaustive_search(spark):
    rng = random.Random(9)
    template, texts = rng.choices("abcde", k=40), []
    for _ in range(200):
        words = list(template)
        for _ in range(rng.randrange(14)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(4)] = rng.choices(
                "abcdex", k=rng.randrange(6)
            )
        texts.append(words)
    options = {
        "templates": [("t", " ".join(template))],
        "min_match": 3,
        "max_gap": 4,
        "min_coverage": 0,
    }
    rows = run_license_scan(spark, map(" ".join, texts), **options)
    actual = [max((span.coverage for span in row.spans), default=0) for row in rows]
    assert actual == [
        most_chained_words(template, text, 3, 4) / len(template) for text in texts
    ]


def test_mentions_match_brute_force_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        "MIT",
        "License",
        "mit_LICENSE mit-license",
        "mit licenses",
        "mit\N{NO-BREAK SPACE}license",
    ]
    texts += [
        "general general public license apache\0license",
        "émit license",
        "M\u0130T license",
        "public license",
    ]
    texts += [prose(3, 200_000) + " the MIT License" * 5000]
    rows = sorted(
        scan_licenses(
            create_documents_df(spark, enumerate(texts)).coalesce(1)
        ).collect()
    )
    assert [(row.n_words, row.mentions) for row in rows] == list(
        map(plain_mentions, texts)
    )


def test_custom_catalogue_duplicate_rows_and_empty_inputs(spark):
    docs_df = create_documents_df(spark, [(None, "For staff eyes only.")] * 2)
    rows = scan_licenses(
        docs_df, [("internal", "staff eyes only"), ("blank", "")], [("staff", "staff")]
    ).collect()
    assert rows == [(None, 4, [("staff", 1)], [("internal", 1.0, 4, 19, 0, 3)])] * 2
    assert scan_licenses(docs_df, [], []).first() == (None, 4, [], [])
    assert run_license_scan(spark, []) == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.document_licenses(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, mentions = plain_mentions(texts[row.doc_id])
        starts = [start for _, start in mentions]
        labels = sorted({label for label, _ in mentions})
        assert row[1:5] == (
            n_words,
            len(mentions),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels)
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert ("cc-by-nc" in row.labels) == ("CC BY-NC 4.0" in texts[row.doc_id])
