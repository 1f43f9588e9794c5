"""Query plans that run each operator with its production settings on a full dataset table.

The ``..._SQL`` constants are independent DuckDB reference queries that the tests compare against.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import repartition_if_small
from tallyhouse.llm import (
    alignment,
    documents,
    host_rules,
    jaccard,
    language,
    licenses,
    mixing,
    near_copies,
    neighbours,
    packing,
    quality_model,
    substrings,
    token_files,
)
from tallyhouse.llm.shingles import SimilarityConfig
from tallyhouse.llm.tokenizing import load_tokenizer
from tallyhouse.sources.dataset import table_path
from tallyhouse.sources.scratch import Scratch

SOURCE_WEIGHTS = (5, 2, 1)
REPEAT_WINDOW = 35


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a dataset table, repartitioning if needed to use every core."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, name)))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a ``held_out`` flag for documents in ``fold``, assigned by the CRC32 of their id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each document's position and checksum."""
    output_dir = Scratch(spark, "token-files").path
    tokenizer = load_tokenizer(spark, "word_bpe_49k.json", tokenizer_dir)
    token_files.write_token_files(
        read(spark, data_dir), output_dir, tokenizer, end_id=1
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted source mix, including repeats."""
    allocated_df = mixing.allocate_copies(
        read(spark, data_dir), mixing.cycling_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return allocated_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on the labels of four of five folds."""
    docs_df = read(spark, data_dir)
    is_held_out = in_fold(5, 0)
    labels_df = spark.read.parquet(table_path(data_dir, "labels")).where(~is_held_out)
    ranker = quality_model.fit(
        docs_df, labels_df.selectExpr("doc_id", "quality AS grade")
    )
    predicted = F.col("accepted").cast("int").alias("predicted")
    scored_df = quality_model.score(docs_df, ranker, threshold=0.3)
    return scored_df.select("doc_id", is_held_out, "score", predicted, "merit")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate passages and hash the remaining text."""
    docs_df = read(spark, data_dir).select("doc_id", "text")
    whitespace = documents.WHITESPACE_PATTERN
    normalized_text = F.trim(
        F.regexp_replace(
            documents.text(), rf"[\x09-\x0D]{whitespace}*| {whitespace}+", " "
        )
    )
    return substrings.remove_duplicate_substrings(docs_df, REPEAT_WINDOW).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{documents.WORD_PATTERN}') AS words
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND {REPEAT_WINDOW - 1} FOLLOWING) AS run
    FROM places),
starts AS (
    SELECT doc_id, word, place,
           len(run) = {REPEAT_WINDOW}
               AND count(*) OVER (PARTITION BY array_to_string(run, ' ')) > 1 AS repeats
    FROM runs),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place
                                     ROWS {REPEAT_WINDOW - 1} PRECEDING) AS is_removed
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return jaccard.components(
        read(spark, data_dir), SimilarityConfig(words=3, threshold=0.9)
    )


def _build_components_sql(threshold_percent: int) -> str:
    return f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{documents.WORD_PATTERN}') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[n:n + 2], ' ')
                                    FOR n IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT one.doc_id AS near, other.doc_id AS far FROM sized one JOIN sized other USING (shingle)
    GROUP BY near, far, one.size, other.size
    HAVING 100 * count(*) >= {threshold_percent} * (one.size + other.size - count(*))),
reached(doc_id, near) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, far FROM reached JOIN links USING (near))
SELECT doc_id, size AS n_shingles, min(near) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


NEAR_DUPLICATE_GROUPS_SQL = _build_components_sql(90)


def near_copy_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates with b-bit MinHash and flag the document to keep in each cluster."""
    return near_copies.components(
        read(spark, data_dir), SimilarityConfig(words=3, threshold=0.85)
    )


NEAR_COPY_VERDICTS_SQL = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_build_components_sql(85)})"
)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries trained on two of three folds.

    ``language`` equals ``lang_pred``, or ``und`` when the margin is too small to be reliable.
    """
    docs_df = read(spark, data_dir)
    is_held_out = in_fold(3, 1)
    predictions_df = language.identify_languages(
        docs_df, language.train_dictionaries(docs_df.where(~is_held_out))
    )
    prediction_cols = F.col("best_guess").alias("lang_pred"), F.col("confidence").alias(
        "score"
    )
    return predictions_df.select(
        "doc_id", is_held_out, *prediction_cols, "language", "margin"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20.

    ``sampled_recall`` is the overall recall, measured against brute force on a sample of queries.
    """
    vectors_df = read(spark, data_dir, "embeddings")
    queries_df = vectors_df.where("vec_id % 20 = 0")
    index = neighbours.build_index(vectors_df)
    neighbours_df = neighbours.search(index, queries_df, k=20)
    recall = neighbours.measure_recall(index, queries_df, neighbours_df, k=20)
    return neighbours_df.withColumn("sampled_recall", F.lit(recall))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it and its source pass the quality rules."""
    evaluated_df = host_rules.evaluate_documents(read(spark, data_dir), host="source")
    result_cols = "base_failed", "kept", "host", "host_failure_rate"
    return evaluated_df.select("doc_id", *host_rules.METRIC_COLUMNS, *result_cols)


RULE_MEASURES_SQL = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '{documents.WORD_PATTERN}') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '{documents.WORD_PATTERN}')] AS lines
    FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[n:n + 2] FOR n IN range(1, len(words) - 1)]) AS run
    FROM texts),
repeats AS (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 3)) FROM repeats)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '{documents.WHITESPACE_PATTERN}', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '{host_rules.SYMBOL_PATTERN}')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN (SELECT doc_id, count(*) AS n FROM covered GROUP BY doc_id) USING (doc_id)
"""


def pack_for_training(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack sequences of 1,024 byte-level tokens; return the chunks with token ids and checksums."""
    tokenizer = load_tokenizer(docs_df.sparkSession, "byte_bpe_50k.json", tokenizer_dir)
    chunks_df = packing.pack(
        docs_df, tokenizer, end_id=0, windows=packing.WindowConfig(length=1024)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_for_training(read(spark, data_dir), tokenizer_dir).drop("ids")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares and their most restrictive terms."""
    return licenses.scan(read(spark, data_dir)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "terms",
        F.size("matches").alias("n_matches"),
        F.array_max("matches.containment").alias("containment"),
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens; return metrics and a digest."""
    tokenizer_files = "byte_bpe_50k.json", "piece_bpe_32k.model"
    tokenizers = alignment.broadcast_tokenizers(spark, *tokenizer_files, tokenizer_dir)
    aligned_df = alignment.align(read(spark, data_dir), tokenizers)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    count_cols = "n_a", "n_b", "n_groups", "n_links"
    return aligned_df.select(
        "doc_id", *count_cols, *alignment.SCORE_COLUMNS, digest.alias("groups_sha256")
    )
