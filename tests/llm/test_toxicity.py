"""The insults and their obfuscated variants in these tests are synthetic."""

import math
import zlib
from collections import Counter

import pytest

from sedge.llm import queries, toxicity
from sedge.llm.lexicon import INTERCEPT, Lexicon, normalize_text
from tests.llm import corpus
from tests.support.frames import make_df

LEXICON = Lexicon(
    {"dolt": 2.0, "sock puppet": 1.0, "nitwit*": 3.0}, ["dolt database", "nitwitty"]
)


@pytest.mark.parametrize(
    "text",
    ["DOLT!", "d0lt", "dоlt", "dΟl7", "ｄｏｌｔ", "𝐝𝐨𝐥𝐭", "do\u200blt", "d\u0336olt"],
)
def test_normalize_text_removes_obfuscation(text):
    assert normalize_text(text) == " dolt "


def test_normalize_text_preserves_numbers_and_accents():
    assert normalize_text("Café 105, $5") == " café 105 $5 "


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("dolt dolt", 4),
        ("a $ock-puppet of nitwits", 4),
        ("doltish soldolt unnitwit", 0),
        ("the Dolt database is nitwitty", 0),
        ("dolt database, you dolt", 2),
        ("word " * 100_000 + "dolt", 2),
        ("", 0),
    ],
    ids=range(7),
)
def test_score_normalizes_by_length_and_skips_exceptions(text, weight):
    score = LEXICON.score(text)
    assert math.log(score / (1 - score)) == pytest.approx(
        INTERCEPT + 100 * weight / (len(normalize_text(text).split()) + 50)
    )


def test_fit_lexicon_learns_terms_stems_and_exceptions_from_bounded_sample(spark):
    def make_text(n):
        suffixes = corpus.random_words(2, -n)
        phrases = (
            "you gronk",
            f"blarg{suffixes[0]} blarg{suffixes[1]}",
            "gronk valley",
            "",
            "",
            "",
            "",
            "",
            "",
            "",
        )
        return f"{corpus.random_text(20, n)} {phrases[n % 10] if n % 10 != 2 or n % 30 == 2 else ''} {corpus.random_text(20, -n)}"

    docs_df = corpus.documents(
        spark, [*((n, make_text(n)) for n in range(10, 1500)), *corpus.edge_case_rows()]
    )
    label_rows = [(n, int(n % 10 < 2)) for n in range(10, 1500)] + [
        (1, 0),
        (2, 1),
        (4, None),
        (None, 1),
        (5, 7),
        (10, 1),
    ]
    labels_df = make_df(spark, "doc_id bigint, toxic int", label_rows)
    config = toxicity.TrainingConfig(documents_per_label=600)
    lexicon = toxicity.fit_lexicon(
        corpus.with_clashing_columns(docs_df),
        corpus.with_clashing_columns(labels_df),
        config,
    )
    assert "gronk valley" in lexicon.exceptions and len(lexicon.weights) < 20
    assert all(
        (lexicon.score(make_text(n)) >= toxicity.THRESHOLD) == (n % 10 < 2)
        for n in range(2000, 2300)
    )


def test_drop_toxic_filters_edge_case_rows_by_text_only(spark):
    clean_df = corpus.with_clashing_columns(
        corpus.documents(spark, corpus.edge_case_rows())
    )
    docs_df = corpus.with_clashing_columns(
        corpus.documents(
            spark, [*corpus.edge_case_rows(), (6, "d0lt"), (None, "nitwits")]
        )
    )
    assert Counter(toxicity.drop_toxic(docs_df, LEXICON).collect()) == Counter(
        clean_df.collect()
    )


def test_fit_lexicon_handles_empty_tables(spark):
    docs_df = corpus.documents(spark, [])
    lexicon = toxicity.fit_lexicon(
        docs_df, make_df(spark, "doc_id bigint, toxic int", [])
    )
    assert (
        lexicon.score("dolt") == lexicon.score(None) < 0.1
        and toxicity.drop_toxic(docs_df, lexicon).isEmpty()
    )


def test_held_out_predictions_meet_recall_and_precision_targets(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in corpus.read_table_rows("labels", "sf0.1")
    }
    rows = queries.toxicity_scores(spark, corpus.folder("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    # About 5% of the texts labelled toxic contain no toxic terms, which limits the achievable recall.
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.93
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.98
    )
