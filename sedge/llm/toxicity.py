"""Learn a weighted lexicon of toxic terms from labelled documents, and score or filter a corpus with it.

Scores depend only on the text. Null and empty texts get the minimum score, as does any text with no matches.
Duplicate rows are scored independently, and an empty input returns no rows.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sedge.functions.columns import arrow_schema
from sedge.llm import frames
from sedge.llm.batches import limit_arrow_batch_size, slice_by_bytes
from sedge.llm.lexicon import INTERCEPT, Lexicon, effective_length, normalize_text
from sedge.operators.partitioning import get_partition_count
from sedge.storage import checkpoint

THRESHOLD = 0.7

_STEM_LENGTHS = range(3, 9)
_RATES_SCHEMA = "label int, key bigint, terms array<int>, rates array<float>"
# L1 penalty, L2 penalty, and the weight at or below which a term is pruned.
_LASSO, _RIDGE, _NEGLIGIBLE = 0.05, 0.01, 0.02
_ITERATIONS = 500


@dataclass(frozen=True)
class TrainingConfig:
    """Limits for lexicon training. They also bound the size of everything broadcast or collected."""

    documents_per_label: int = 20_000
    most_terms: int = 2_000
    most_exceptions: int = 2_000
    # Minimum number of toxic texts containing a term, and minimum ratio of its toxic to clean frequency.
    term_support: int = 2
    term_lift: float = 3.0
    # Minimum number of clean texts containing an exception. It must not appear in any toxic text.
    exception_support: int = 5


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Learn terms, exceptions and weights from at most ``config.documents_per_label`` full texts per label.

    Candidate terms are the words and prefixes that best separate toxic texts from clean ones. Exceptions are the
    unigrams and bigrams around their matches that occur only in clean texts. Weights maximise the penalised
    likelihood of the labels, which prunes terms that merely co-occur with predictive ones.

    Labels other than 0 and 1 are ignored. Texts are deduplicated and treated as toxic if any copy is labelled
    toxic. If there are no toxic texts, the lexicon is empty and filters nothing out.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = _sample_training_texts(
        docs, labels, config.documents_per_label, id_col, text_col, label_col
    )
    candidates = dict.fromkeys(_select_candidate_terms(texts, config), 1.0)
    if not candidates:
        return Lexicon({})
    exceptions = _learn_exceptions(texts, Lexicon(candidates), config)
    weights = _fit_weights(
        _compute_term_rates(texts, Lexicon(candidates, exceptions)), len(candidates)
    )
    lexicon = Lexicon(
        {
            term: float(weight)
            for term, weight in zip(candidates, weights)
            if weight > _NEGLIGIBLE
        }
    )
    return Lexicon(
        lexicon.weights,
        [phrase for phrase in exceptions if lexicon.hits(normalize_text(phrase))],
    )


def toxicity(lexicon: Lexicon, text_col: str = "text") -> Column:
    """Return the toxicity score of each full text, from 0 to 1."""

    @F.arrow_udf("double")
    def lexicon_score(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.score(text.as_py()) for text in texts], pa.float64())

    return lexicon_score(text_col)


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.where(toxicity(lexicon, text_col) < threshold)


def _sample_training_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int,
    id_col: str,
    text_col: str,
    label_col: str,
):
    doc_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    doc_labels = checkpoint(doc_labels)
    counts = dict(doc_labels.groupBy("label").count().collect())
    clean, toxic = (
        frames.bounded_sample(
            doc_labels.where(f"label = {n}"), counts.get(n, 0), max_per_label, "id"
        )
        for n in (0, 1)
    )
    texts = docs.select(
        F.col(id_col).alias("id"), frames.text_or_empty(text_col).alias("text")
    )
    sampled = (
        texts.join(F.broadcast(clean.union(toxic)), "id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    num_partitions = min(
        get_partition_count(docs.sparkSession),
        1 + sum(min(count, max_per_label) for count in counts.values()) // 1000,
    )
    return checkpoint(sampled.repartition(num_partitions))


def _count_document_frequencies(
    texts: DataFrame, extract_features: Callable[[str], set[str]]
) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts containing each feature, after text normalization."""
    schema_ddl = "feature string, toxic bigint, clean bigint"
    schema = arrow_schema(schema_ddl)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches):
            counters = Counter(), Counter()
            for row in batch.to_pylist():
                counters[row["label"]].update(
                    extract_features(normalize_text(row["text"]))
                )
            for label, counter in enumerate(counters):
                counts = np.fromiter(counter.values(), np.int64, len(counter))
                yield pa.record_batch(
                    [list(counter), counts * label, counts * (1 - label)], schema
                )

    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    return texts.mapInArrow(count_features, schema_ddl).groupBy("feature").agg(*sums)


def _extract_words_and_stems(folded: str) -> set[str]:
    words = set(folded.split())
    stems = {
        word[:length]
        for word in words
        for length in _STEM_LENGTHS
        if length <= len(word)
    }
    return words.union(stem + "*" for stem in stems)


def _select_candidate_terms(texts: DataFrame, config: TrainingConfig) -> list[str]:
    toxic_count, total_count = texts.agg(F.sum("label"), F.count("*")).first()
    if not toxic_count:
        return []
    toxic_prior = toxic_count / (total_count + 1)
    gain = F.expr(f"""toxic * ln(toxic / (toxic + clean) / {toxic_prior}D)
        + clean * ln(greatest(clean, 1) / (toxic + clean) / {1 - toxic_prior}D)""")
    candidates = _count_document_frequencies(texts, _extract_words_and_stems).where(
        (F.col("toxic") >= config.term_support)
        & (
            F.col("toxic") * (1 - toxic_prior)
            >= F.col("clean") * toxic_prior * config.term_lift
        )
    )
    support = {
        row.feature: row.toxic
        for row in candidates.orderBy(gain.desc(), "feature").take(config.most_terms)
    }
    # A stem that matches no more toxic texts than a longer term would only add false positives.
    stems = (
        (term, f"{term[:length]}*") for term in support for length in _STEM_LENGTHS
    )
    redundant_stems = {
        stem
        for term, stem in stems
        if stem != term and support.get(stem) == support[term]
    }
    return [term for term in support if term not in redundant_stems]


def _learn_exceptions(
    texts: DataFrame, candidates: Lexicon, config: TrainingConfig
) -> list[str]:
    def extract_context_ngrams(folded: str) -> set[str]:
        ngrams = set()
        for start in {start for _, start in candidates.hits(folded)}:
            stop = folded.index(" ", start + 1)
            prev_start, next_stop = max(folded.rfind(" ", 0, start), 0), max(
                folded.find(" ", stop + 1), stop
            )
            ngrams.update(
                folded[low + 1 : high]
                for low, high in ((start, stop), (prev_start, stop), (start, next_stop))
            )
        return ngrams

    exceptions = _count_document_frequencies(texts, extract_context_ngrams).where(
        f"toxic = 0 AND clean >= {config.exception_support}"
    )
    return [
        row.feature
        for row in exceptions.orderBy(F.desc("clean"), "feature").take(
            config.most_exceptions
        )
    ]


def _compute_term_rates(texts: DataFrame, candidates: Lexicon) -> pa.Table:
    """Collect each text's label, matched terms and length-normalized term frequencies, in deterministic order."""
    schema = arrow_schema(_RATES_SCHEMA)

    def featurize_row(row: dict) -> dict:
        normalized = normalize_text(row["text"])
        term_counts = Counter(term_id for term_id, _ in candidates.hits(normalized))
        length = effective_length(normalized)
        return row | {
            "terms": list(term_counts),
            "rates": [count / length for count in term_counts.values()],
        }

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches):
            yield pa.RecordBatch.from_pylist(
                [featurize_row(row) for row in batch.to_pylist()], schema
            )

    return (
        texts.withColumn("key", F.xxhash64("text"))
        .mapInArrow(featurize_batches, _RATES_SCHEMA)
        .toArrow()
        .sort_by("key")
    )


def _fit_weights(sample: pa.Table, num_terms: int) -> np.ndarray:
    """Fit a logistic regression with non-negative weights using accelerated projected gradient descent."""
    text_ids = pc.list_parent_indices(sample["terms"].combine_chunks()).to_numpy()
    term_ids, rates = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("terms", "rates")
    )
    labels = sample["label"].to_numpy()
    curvature = (
        np.bincount(term_ids, rates * np.bincount(text_ids, rates)[text_ids], num_terms)
        / 4
        + _RIDGE
    )
    weights = lookahead = np.zeros(num_terms)
    for step in range(_ITERATIONS):
        scores = 1 / (
            1
            + np.exp(
                -INTERCEPT
                - np.bincount(text_ids, lookahead[term_ids] * rates, len(sample))
            )
        )
        gradient = (
            np.bincount(term_ids, (scores - labels)[text_ids] * rates, num_terms)
            + _LASSO
            + _RIDGE * lookahead
        )
        prev_weights = weights
        weights = np.maximum(0, lookahead - gradient / curvature)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
