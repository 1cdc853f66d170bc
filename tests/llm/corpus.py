"""Small test corpora. All texts, insults and credentials in them are synthetic."""

import itertools
import os
import random
import string

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sedge.llm import queries
from sedge.llm.tokenizing import vocabulary_path
from tests.support.frames import make_df

# Column names that the operators use internally.
CLASHING_COLUMNS = """doc row key hash digest size shard slot keys tie group goal cut copies target weight node block spans
    found covered score start ids part lane count first component vector cell _word _bits _section""".split()

_random = random.Random(0)
WORDS = [
    "".join(_random.choices(string.ascii_lowercase, k=_random.randint(3, 9)))
    for _ in range(5000)
]


def random_words(count, seed):
    return random.Random(seed).choices(WORDS, k=count)


def random_text(count, seed):
    return " ".join(random_words(count, seed))


def apply_random_edits(words, num_edits, seed):
    """Return a copy of ``words`` with up to ``num_edits`` random substitutions, insertions and deletions."""
    rng, result = random.Random(seed), list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(result))
        result[index : index + rng.choice((0, 1, 1))] = rng.choices(
            WORDS, k=rng.choice((0, 1, 1))
        )
    return result


def documents(spark, rows, partitions=3):
    """Build a repartitioned documents DataFrame from (id, text) or (id, text, source) tuples."""
    records = [
        (
            row[0],
            row[1],
            "en",
            row[2] if len(row) > 2 else "web",
            row[1] and len(row[1]) or 0,
        )
        for row in rows
    ]
    return make_df(spark, queries.SCHEMAS["documents"], records).repartition(partitions)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in [*CLASHING_COLUMNS, "a.b"]})


def make_embeddings_df(spark, rows):
    records = [
        (key, vector.tolist() if isinstance(vector, np.ndarray) else vector, 0)
        for key, vector in rows
    ]
    return make_df(spark, queries.SCHEMAS["embeddings"], records).repartition(3)


def edge_case_rows():
    """Return rows covering nulls, empty and very long texts, non-Latin scripts, duplicate rows and a duplicate id."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n", "web"),
        (4, random_text(60_000, 4), "books"),
        (
            5,
            "Ünïcödé 😀 中文, it's e\u0301 <|endoftext|> <|ENDOFTEXT|> İ ΟΔΟΣ\u00a0x\x1f!?. 42.",
            "é",
        ),
        (6, random_text(40, 6), "web"),
        (6, random_text(40, 6), "web"),
        (6, random_text(30, 7), None),
        (None, random_text(20, 8), "web"),
        (-(2**63), "least", "web"),
        (2**63 - 1, "greatest", ""),
    ]


def token_ids(texts, eos_id, vocabulary_name=queries.VOCABULARY):
    """Return reference token ids by encoding each full text directly with the tokenizer and appending ``eos_id``."""
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def connected_components(num_nodes, has_edge):
    """Label each node with the smallest index in its component, using brute-force pairwise ``has_edge`` checks."""
    labels = list(range(num_nodes))
    for a, b in itertools.combinations(range(num_nodes), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def edit_distance(left, right):
    """Compute the Levenshtein distance by evaluating the full dynamic programming matrix row by row."""
    symbol_ids = {}
    left, right = (
        np.array([symbol_ids.setdefault(x, len(symbol_ids)) for x in seq])
        for seq in (left, right)
    )
    offsets = row = np.arange(len(right) + 1)
    for row_index, symbol in enumerate(left, 1):
        costs = np.append(
            row_index, np.minimum(row[1:] + 1, row[:-1] + (right != symbol))
        )
        row = np.minimum.accumulate(costs - offsets) + offsets
    return int(row[-1])


def folder(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_table_rows(name, scale="sf0.01"):
    return pq.read_table(os.path.join(folder(scale), f"{name}.parquet")).to_pylist()


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
