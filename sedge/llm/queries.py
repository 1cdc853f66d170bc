"""Queries that run each operator with production settings on the corpus tables under ``root``.

Reports contain checksums instead of texts and token ids, so that two runs can be compared cheaply. Stages
take and return documents, and together form the corpus preparation pipeline.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.llm import (
    credentials,
    frames,
    licences,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    sharding,
    similar_vectors,
    token_store,
    toxicity,
)
from sedge.llm.lexicon import Lexicon
from sedge.llm.licence_texts import BASE_PHRASES
from sedge.llm.tokenizing import ID_TYPE, vocabulary_path
from sedge.storage import checkpoint
from sedge.workspace import Workspace

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
}
VOCABULARY = "word_bpe_49k.json"
SHARDS = 16
SOURCE_WEIGHTS, MIX_BUDGET = (5, 2, 1), 1.5
SEQUENCE_TOKENS = 4096
PACKED_END_ID = 1
STORED_END_ID = 2


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the corpus table ``<name>.parquet`` under ``root``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{root.rstrip('/')}/{name}.parquet"
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, partitioned by length, language and source.

    Identical texts are co-located in one shard unless there are enough of them to skew the shard sizes.
    """
    text = frames.text_or_empty("text")
    digests = {
        "size": sharding.text_bytes(),
        "text_crc32": F.crc32(text.cast("binary")),
        "hash": F.xxhash64(text),
    }
    docs = checkpoint(
        read_table(spark, root, "documents").withColumns(digests).drop("text")
    )
    dimensions = [F.log("size"), "lang", "source"]
    assigned = sharding.assign_shards(
        docs, dimensions, shards=SHARDS, size=F.col("size"), together=F.col("hash")
    )
    return assigned.selectExpr(
        "doc.doc_id",
        "size",
        "doc.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps the document."""
    clusters = near_duplicates.near_duplicate_classes(
        read_table(spark, root, "documents")
    )
    return clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Report the words sampled per document, with round-robin source weights 5, 2, 1 and a 150% word budget."""
    report = _plan_mix(read_table(spark, root, "documents")).report(MIX_BUDGET)
    return report.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def packed_sequences(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences, and report each chunk's position and token id checksum."""
    docs = read_table(spark, root, "documents")
    vocab_path = vocabulary_path(VOCABULARY, tokenizer_dir)
    chunks = packing.pack_documents(docs, vocab_path, PACKED_END_ID, SEQUENCE_TOKENS)
    return chunks.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """Report each document's licence labels, with separate match statistics for the three base phrases."""
    base_matches = F.filter(
        "phrases", lambda match: match["phrase"].isin(*BASE_PHRASES)
    )
    return (
        licences.scan_licences(read_table(spark, root, "documents"))
        .withColumn("base", base_matches)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100, with the measured recall."""
    embeddings = read_table(spark, root, "embeddings")
    index = neighbours.build_index(embeddings)
    queries = embeddings.where("vec_id % 100 = 0")
    leaf_visits, recall = index.calibrate(queries)
    results = index.search(queries, leaf_visits).withColumnRenamed("distance", "score")
    return results.withColumns(
        {"leaf_visits": F.lit(leaf_visits), "measured_recall": F.lit(recall)}
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Return each embedding's match count (cosine >= 0.95), its component, and whether deduplication keeps it."""
    components = similar_vectors.similar_vector_components(
        read_table(spark, root, "embeddings")
    )
    return components.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def stored_tokens(
    spark: SparkSession,
    root: str,
    workspace: Workspace | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to the ``tokens`` store, then read it back to report each document's offset and checksum."""

    @F.arrow_udf("bigint")
    def ids_crc32(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().view(ID_TYPE)
        return pa.array(
            [
                zlib.crc32(values[start:stop])
                for start, stop in pairwise(ids.offsets.to_pylist())
            ],
            pa.int64(),
        )

    docs = read_table(spark, root, "documents")
    vocab_path = vocabulary_path(VOCABULARY, tokenizer_dir)
    path = (workspace or Workspace.scratch(spark)).path("tokens")
    store = token_store.write_tokens(docs, path, vocab_path, STORED_END_ID)
    return store.documents().select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labels, a third of which are held out."""
    docs = read_table(spark, root, "documents")
    score = toxicity.toxicity(_fit_training_lexicon(spark, docs, root))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Report each document's full credential matches as ``kind:start:end``, with counts and a checksum of strong ones."""
    kinds = F.lit([rule.kind for rule in credentials.RULES])

    def to_sortable_entry(span: Column) -> Column:
        text = F.concat_ws(":", span["kind"], span["match_start"], span["end"]).alias(
            "text"
        )
        return F.struct(
            span["match_start"], F.array_position(kinds, span["kind"]), text
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    count_template = "bigint(size(filter(spans, span -> span.kind = '{0}'))) AS n_{0}"
    return credentials.find_secrets(read_table(spark, root, "documents")).select(
        "doc_id",
        *(
            F.expr(count_template.format(rule.kind))
            for rule in credentials.STRONG_RULES
        ),
        F.sha2(format_spans(F.filter("spans", lambda span: span["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def toxicity_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labelled corpus under ``root``."""
    return toxicity.drop_toxic(
        docs, _fit_training_lexicon(spark, read_table(spark, root, "documents"), root)
    )


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deduplicate documents, keeping one per cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def secret_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the modified texts."""
    return credentials.redact_secrets(docs, length_col="n_chars")


def mix_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights."""
    return _plan_mix(docs).take(docs, MIX_BUDGET)


def pack_stage(
    spark: SparkSession, docs: DataFrame, root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise the documents and pack their chunks into sequences.

    Uses a smaller word cache than a standalone run, because earlier stages have already grown the executor heaps.
    """
    vocab_path = vocabulary_path(VOCABULARY, tokenizer_dir)
    return packing.pack_documents(
        docs, vocab_path, PACKED_END_ID, SEQUENCE_TOKENS, words_remembered=200_000
    )


def _plan_mix(docs: DataFrame) -> mixing.MixPlan:
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS), [MIX_BUDGET]
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _fit_training_lexicon(spark: SparkSession, docs: DataFrame, root: str) -> Lexicon:
    return toxicity.fit_lexicon(
        docs, read_table(spark, root, "labels").where(~_is_held_out())
    )
