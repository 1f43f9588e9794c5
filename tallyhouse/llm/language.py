"""Compression-based language identification.

A text sample from each language is used as a Zstandard raw-content dictionary. A text compresses
best with the dictionary of its own language, because they share words and syllables.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import documents, tasks
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.sources.dataset import literal_table

UNDETERMINED = "und"
RESULT_SCHEMA = "best_guess string, language string, margin double, confidence double"

COMPRESSION_LEVEL = 5
# Compress in blocks, since a long text would soon back-reference itself instead of the dictionary.
BLOCK_BYTES = 4096
# Pad with zeros, or very short inputs would be stored uncompressed regardless of the dictionary.
BLOCK_FRAME = b" %s " + bytes(32)
# Each additional compressed byte divides a language's odds by this factor.
ODDS_PER_BYTE = 2.0


@dataclass(frozen=True)
class SamplingConfig:
    """Dictionary size limits. The defaults allow about 256 kB per language and 64 MB in total.

    Each dictionary consists of ``passages`` distinct passages, sampled from any position in
    approximately ``documents`` documents of its language.
    """

    documents: int = 2000
    passages: int = 1000
    passage_bytes: int = 256
    max_languages: int = 250


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text, keeping letters and combining marks and collapsing the rest to spaces."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
    has_letter = pc.match_substring_regex(texts, r"\pL")
    return pc.if_else(has_letter, normalized, "").cast(pa.large_binary()).to_pylist()


def train_dictionaries(
    examples_df: DataFrame, config: SamplingConfig = SamplingConfig()
) -> dict[str, bytes]:
    """Build one dictionary per language from (text, lang) rows, most common language first.

    Rows with a null language or no letters are ignored, and passages are deduplicated. Raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labelled_df = examples_df.select(
        documents.text(), F.col("lang").cast("string")
    ).dropna()
    distinct_text_count = F.greatest(F.approx_count_distinct("text"), F.lit(1))
    counts = (
        labelled_df.groupBy("lang")
        .agg(distinct_text_count)
        .take(config.max_languages + 1)
    )
    if len(counts) > config.max_languages:
        raise ValueError(f"more than {config.max_languages} languages")
    counts_df = literal_table(
        examples_df.sparkSession, {"lang": "string", "texts": "bigint"}, counts
    )
    is_sampled = F.pmod(F.xxhash64("text"), "texts") < config.documents
    sampled_df = labelled_df.join(F.broadcast(counts_df), "lang").where(is_sampled)
    extract_fn = partial(_extract_passages, config.passage_bytes)
    passages_df = tasks.map_texts(
        sampled_df, extract_fn, "lang string, passage binary"
    ).distinct()
    order_by = [F.xxhash64("passage"), F.col("passage")]
    selected_df = top_per_group(
        passages_df, ["lang"], order_by, config.passages, "place"
    )
    dictionaries = {
        lang: bytearray() for _, lang in sorted((-n, lang) for lang, n in counts)
    }
    for lang, _, passage in sorted(
        selected_df.select("lang", "place", "passage").collect()
    ):
        dictionaries[lang] += passage
    return {lang: bytes(content) for lang, content in dictionaries.items() if content}


def _extract_passages(size: int, batch: pa.RecordBatch) -> tasks.Columns:
    langs, passages = [], []
    for lang, text in zip(
        batch["lang"].to_pylist(), normalize_texts(batch["text"]), strict=True
    ):
        blocks = _split_blocks(text, size)
        langs += [lang] * len(blocks)
        passages += blocks
    return {"lang": langs, "passage": passages}


def _split_blocks(text: bytes, size: int) -> list[bytes]:
    return [text[start : start + size] for start in range(0, len(text), size)]


def identify_languages(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    min_margin_bytes: int = 2,
) -> DataFrame:
    """Add ``best_guess``, ``language``, ``margin`` and ``confidence`` columns.

    ``best_guess`` is the language whose dictionary compresses the full text best. ``margin`` is the
    fraction of bytes it saves over the runner-up. If the saving is below either minimum, the guess
    is rejected and ``language`` is ``und``. ``confidence`` ranges from 0 to 1. Ties go to the
    earlier dictionary, and a single language is compared with compression without a dictionary.

    If the text is null or has no letters, or there are no dictionaries, both labels are ``und`` and
    both scores are 0. Each result depends only on the row's text, and empty input gives empty
    output. Existing columns with the same names are overwritten. Texts are never truncated, and
    each needs a few times its size in task memory.
    """
    dictionaries_bc = docs_df.sparkSession.sparkContext.broadcast(
        tuple(dictionaries.items())
    )
    return tasks.annotate(
        docs_df,
        partial(_identify_batch, dictionaries_bc, min_margin, min_margin_bytes),
        RESULT_SCHEMA,
    )


@lru_cache(maxsize=1)
def _build_compressors(
    dictionaries: tuple[tuple[str, bytes], ...],
) -> list[zstandard.ZstdCompressor]:
    """Build one compressor per language, padding to at least two with dictionary-free ones."""
    make_raw_dict = partial(
        zstandard.ZstdCompressionDict, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dicts = [make_raw_dict(content) for _, content in dictionaries] + [None] * (
        2 - len(dictionaries)
    )
    return [
        zstandard.ZstdCompressor(COMPRESSION_LEVEL, zstd_dict)
        for zstd_dict in zstd_dicts
    ]


def _identify_batch(
    dictionaries: Broadcast, min_margin: float, min_margin_bytes: int, texts: pa.Array
) -> tasks.Columns:
    blocks_by_text = [
        [BLOCK_FRAME % block for block in _split_blocks(text, BLOCK_BYTES)]
        for text in normalize_texts(texts)
    ]
    sizes = np.column_stack(
        [
            [
                sum(len(compressor.compress(block)) for block in blocks)
                for blocks in blocks_by_text
            ]
            for compressor in _build_compressors(dictionaries.value)
        ]
    )
    langs = np.array(
        [lang for lang, _ in dictionaries.value] or [UNDETERMINED], dtype=object
    )
    best_idx = sizes[:, : len(langs)].argmin(axis=1)
    best_size = sizes[np.arange(len(best_idx)), best_idx]
    runner_up_size = np.sort(sizes, axis=1)[:, 1]
    has_guess = (best_size > 0) & bool(dictionaries.value)
    margins = (runner_up_size - best_size) / np.maximum(runner_up_size, 1)
    is_accepted = (
        has_guess
        & (margins >= min_margin)
        & (runner_up_size - best_size >= min_margin_bytes)
    )
    odds = ODDS_PER_BYTE ** np.minimum(best_size[:, None] - sizes, 0)
    return {
        "best_guess": np.where(has_guess, langs[best_idx], UNDETERMINED),
        "language": np.where(is_accepted, langs[best_idx], UNDETERMINED),
        "margin": margins,
        "confidence": has_guess / odds.sum(axis=1),
    }
