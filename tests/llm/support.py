"""Small synthetic corpora and brute-force reference implementations of the operators."""

import os
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.tokenizing import load_tokenizer

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row fingerprint _right_doc_id _lane count size words lines host kept copies col place weight "
    "given bounds n_words n_removed spans length offset ids score merit component_id a.b c`d "
    "member label groups n_best pair word n language best_guess margin confidence terms matches"
).split()

# Synthetic texts with unusual whitespace, scripts and lengths.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    " padded  text\r\n\r\nit's\u00a0here \u3000 ÄÖ Σ. ",
    "漢字 🎪🎪 e\u0301 <|endoftext|> a\x00b\x1c\x85 1,000.50!? Привет мир",
    "x" * 5000,
]


def random_text(num_words, seed, vocabulary=5000):
    """Generate a random sequence of synthetic words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_templated_texts(count, words=200, slots=20):
    """Generate texts from one template whose evenly spaced slots each take one of three values."""
    rng = random.Random(count)
    template = [f"t{index}" for index in range(words)]
    for slot in range(slots):
        template[slot * (words // slots) + 4] = f"s{slot}v{{}}"
    return [
        " ".join(template).format(*rng.choices("123", k=slots)) for _ in range(count)
    ]


def make_corpus(spark, rows, partitions=3):
    """Create a documents DataFrame from tuples of leading columns or from texts (IDs from 0)."""
    tuples = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [dict(zip(DOCUMENTS.names, row)) for row in tuples]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS)).repartition(
        partitions
    )


def with_conflicting_columns(docs):
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def bag(rows, *columns):
    """Collect the rows of a DataFrame into a multiset of tuples."""
    return Counter(
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    )


def load_tokenizers(spark, filename):
    """Return a reference ``Tokenizer`` and the broadcast version that the operators accept."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    broadcast_tokenizer = load_tokenizer(spark, filename)
    return Tokenizer.from_str(broadcast_tokenizer.value), broadcast_tokenizer


def pack_token_ids(tokenizer, text, eos_id):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, eos_id], "<u4").tobytes()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def repeated_word_positions(texts, size):
    """Return each text's word positions covered by an n-gram that repeats in the corpus."""
    ngrams_by_text = [sliding_windows(split_words(text), size) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(size)
        }
        for ngrams in ngrams_by_text
    ]


def shingle_set(text, size):
    words = split_words((text or "").encode().lower().decode())
    return frozenset(sliding_windows(words, min(size, len(words))) if words else ())


def brute_force_similar_pairs(rows, size, threshold):
    """Return {(low ID, high ID): Jaccard similarity} by comparing all pairs of (doc_id, text)."""
    shingle_sets = sorted(
        (
            (doc_id, shingle_set(text, size))
            for doc_id, text in rows
            if doc_id is not None
        )
    )
    scores = {}
    for (low_id, left), (high_id, right) in combinations(shingle_sets, 2):
        score = Fraction(len(left & right), len(left | right) or 1)
        if low_id != high_id and score >= Fraction(str(threshold)):
            scores[low_id, high_id] = max(
                float(score), scores.get((low_id, high_id), 0)
            )
    return scores


def min_reachable_ids(ids, edges):
    labels = {node: node for node in ids}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
