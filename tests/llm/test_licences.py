import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sedge.llm import queries
from sedge.llm.licence_texts import BASE_PHRASES, NOTICES
from sedge.llm.licences import scan_licences
from sedge.llm.suffix_automaton import SuffixAutomaton
from tests.llm import corpus

TOKENS = st.lists(st.integers(1, 3), min_size=1, max_size=12)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_base_report(doc_id, text):
    words = split_words(text)
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(TOKENS, min_size=1, max_size=4), st.lists(st.integers(0, 3), max_size=30)
)
def test_suffix_automaton_matches_brute_force_substring_search(sequences, text):
    def find_occurrences(pattern):
        ends = (
            (n, end)
            for n, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
        )
        return [
            (n, end)
            for n, end in ends
            if sequences[n][end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for stop, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            size
            for size in range(stop + 1)
            if find_occurrences(text[stop - size : stop])
        )
        assert not length or automaton.places(state) == find_occurrences(
            text[stop - length : stop]
        )
        full_matches = [
            n
            for n, sequence in enumerate(sequences)
            if text[:stop][-len(sequence) :] == sequence
        ]
        assert sorted(automaton.completed(state, length)) == full_matches


def test_scan_distinguishes_notices_and_tolerates_edits(spark):
    mit = NOTICES["mit"].split()
    texts = {
        label: f"{corpus.random_text(50, 1)}\n# " + "\n# ".join(text.upper().split())
        for label, text in NOTICES.items()
    }
    texts["filled in"] = " ".join(
        [*mit[:20], "by", "Example", "Makers", *mit[22:50], *mit[58:]]
    )
    texts["fragment"] = " ".join(mit[:15])
    texts["backwards"] = " ".join(
        word for start in range(78, -1, -6) for word in [*mit[start : start + 6], "xyz"]
    )
    texts["two"] = f"{NOTICES['isc']} {corpus.random_text(100, 2)} {NOTICES['gpl-2']}"
    rows = scan_licences(
        corpus.documents(spark, list(enumerate(texts.values())))
    ).collect()
    actual = dict(zip(texts, sorted(rows)))
    for label, text in NOTICES.items():
        assert (actual[label].labels, actual[label].notices) == (
            [label],
            [(label, 50, 50 + len(split_words(text)), 1.0)],
        )
    assert (actual["filled in"].labels, actual["filled in"].score) == (
        ["mit"],
        pytest.approx(0.88, abs=0.02),
    )
    assert all(
        not actual[name].labels and 0 < actual[name].score < 0.2
        for name in ("fragment", "backwards")
    )
    assert actual["two"].labels == ["gpl-2", "isc"]


def test_report_finds_all_base_phrases_in_edge_case_rows(spark, tmp_path):
    texts = [
        "CC_BY-nc cc cc by nc.",
        "écc by nc, cc by\u00a0nc",
        "x " * 99_999 + "UNDER the\nMIT License",
    ]
    rows = [*corpus.edge_case_rows(), (49, NOTICES["apache-2"]), *enumerate(texts, 50)]
    corpus.documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.licence_report(spark, str(tmp_path)).collect()
    assert sorted((row[:6] for row in actual), key=repr) == sorted(
        (expected_base_report(*row[:2]) for row in rows), key=repr
    )
    assert scan_licences(
        corpus.with_clashing_columns(corpus.documents(spark, rows))
    ).count() == len(rows)
    assert scan_licences(corpus.documents(spark, [])).isEmpty()


def test_corpus_labels_include_base_labels(spark):
    actual = sorted(queries.licence_report(spark, corpus.folder()).collect())
    expected = sorted(
        expected_base_report(row["doc_id"], row["text"])
        for row in corpus.read_table_rows("documents")
    )
    assert [row[:6] for row in actual] == expected
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in actual
    )
    assert any("gpl-3" in row.labels for row in actual)
