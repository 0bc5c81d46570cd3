import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kilocast.llm.jobs import license_report
from kilocast.llm.license_texts import BASE_PHRASES, NOTICES
from kilocast.llm.licenses import LicenseScanner, scan_licenses
from kilocast.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    create_df_with_conflicting_columns,
    generate_prose,
)
from tests.support import assert_rows_equal

TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=10)


def test_report_finds_all_base_phrases(spark, corpus, texts):
    expected = []
    for doc_id, text in texts.items():
        words = brute_force.words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
        hits = [
            (n, label)
            for ngram, label in phrases
            for n in range(len(words))
            if words[n : n + len(ngram)] == ngram
        ]
        starts = [n for n, _ in hits]
        labels = ",".join(sorted({label for _, label in hits}))
        expected.append(
            (
                doc_id,
                len(words),
                len(hits),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    rows = license_report(spark, corpus).collect()
    assert_rows_equal([row[:6] for row in rows], expected)
    assert all(
        0 <= row.score <= 1
        and set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in rows
    )
    assert any(row.labels != row.base_labels for row in rows)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TOKENS, min_size=1, max_size=4), TOKENS)
def test_matching_statistics_match_brute_force_search(sequences, query):
    automaton = SuffixAutomaton(sequences)

    def find_occurrences(pattern: list) -> set:
        ends = (
            (n, end)
            for n, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
        )
        return {
            (n, end)
            for n, end in ends
            if sequences[n][end - len(pattern) : end] == pattern
        }

    for end, (state, length) in enumerate(automaton.matching_statistics(query), 1):
        assert length == max(
            size for size in range(end + 1) if find_occurrences(query[end - size : end])
        )
        assert not length or set(automaton.places[state]) == find_occurrences(
            query[end - length : end]
        )
        full_matches = {
            n for n in automaton.endings[state] if len(sequences[n]) <= length
        }
        assert full_matches == {
            n
            for n, sequence in enumerate(sequences)
            if query[:end][-len(sequence) :] == sequence
        }


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("x a b c d e f g h i j", [(1, 11, 0, 10, 1.0)]),
        ("a b c x x e f g x h i j", [(0, 12, 0, 10, 0.9)]),
        ("a b c d x x x x x g h i j", [(0, 4, 0, 4, 0.4), (9, 13, 6, 10, 0.4)]),
        ("g h i j a b c", [(0, 4, 6, 10, 0.4), (4, 7, 0, 3, 0.3)]),
        ("a b c d b c d e", [(0, 8, 0, 5, 0.5)]),
        ("a b x d e x g h", []),
    ],
)
def test_chains_only_ordered_matches_within_max_gap(text, spans):
    scanner = LicenseScanner(
        {}, {"letters": "a b c d e f g h i j"}, min_match=3, max_gap=4
    )
    assert [span[2:] for span in scanner.scan(pa.array([text]))[0][1]] == spans


@pytest.mark.parametrize("label", NOTICES)
def test_detects_full_notice_in_code_comment(label):
    text = f"{generate_prose(0, 20)}\n{NOTICES[label].upper().replace('\n', '\n# ')}\n{generate_prose(1, 20)}"
    spans = LicenseScanner().scan(pa.array([text]))[0][1]
    assert [
        span[2] for span in spans if span[:2] == (label, False) and span[-1] == 1
    ] == [20]


def test_handles_edited_notices_and_edge_cases(spark):
    edited = (
        NOTICES["mit"]
        .replace("sublicense, ", "")
        .replace("any person", "anybody at all")
    )
    rows = [
        (1, edited),
        (1, edited),
        (None, None),
        (2, "all rights"),
        (3, "reserved"),
        (4, NOTICES["mit"][:120]),
    ]
    result_df = scan_licenses(
        create_df_with_conflicting_columns(spark, rows).coalesce(1)
    )
    labels_df = result_df.selectExpr("doc_id", "array_join(labels, ',')", "score > 0")
    assert_rows_equal(
        labels_df,
        [
            *[(1, "mit", True)] * 2,
            (None, "", False),
            (2, "", False),
            (3, "", False),
            (4, "", True),
        ],
    )
    assert_extra_columns_preserved(result_df, "labels", "spans", "score")
