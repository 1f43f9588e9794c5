"""Group spelling variants using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Each word is encoded as a binary vector with one dimension per letter occurrence, such as "the k-th
e". An insertion changes one dimension and a substitution changes two. Dimensions are hashed into
parts, so words one edit apart differ in at most two parts. Each way of omitting that many parts
gives a *signature*; words are joined on signature and candidates are verified by edit distance.

Anagrams share all signatures, which skews the join. Hot keys are split until none remain: a single
edit leaves either the first or the second half of a word unchanged, and the same holds recursively
within the other half. No pairs are missed, and only built-in Spark functions are used.
"""

from dataclasses import dataclass
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_all, with_columns_once
from tallyhouse.llm import documents, tasks
from tallyhouse.operators.graphs import with_root_paths
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import Scratch, materialize


@dataclass(frozen=True)
class VocabularyConfig:
    """The regex for a word character (``letter``), and the minimum word length and frequency."""

    letter: str = r"[A-Za-z\xC0-\xFF]"
    min_length: int = 6
    min_count: int = 5


@dataclass(frozen=True)
class PartEnumConfig:
    """Tuning settings that affect performance but never the result.

    Dimensions are hashed into ``partitions`` of ``parts`` each. More parts give more signatures,
    each shared by fewer words. A join key holds at most ``crowd`` words, unless they are all within
    one edit of each other.
    """

    partitions: int = 1
    parts: int = 5
    crowd: int = 128

    def __post_init__(self):
        if self.partitions < 1 or self.parts <= 2 // self.partitions:
            raise ValueError(f"a signature would cover no part: {self}")
        if self.partitions * self.parts > 63:
            raise ValueError(f"a set of parts has to fit the bits of a long: {self}")

    def subsets(self, distance: int) -> list[tuple[int, ...]]:
        """Return part subsets such that vectors within Hamming ``distance`` match on at least one."""
        subset_size = self.parts - distance // self.partitions
        starts = range(0, self.partitions * self.parts, self.parts)
        return [
            subset
            for start in starts
            for subset in combinations(range(start, start + self.parts), subset_size)
        ]


def group_variants(
    docs_df: DataFrame,
    vocabulary: VocabularyConfig = VocabularyConfig(),
    dominance: int = 5,
    scheme: PartEnumConfig = PartEnumConfig(),
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for every word in the corpus vocabulary.

    Two words are *neighbours* if they differ by one inserted, deleted or substituted code point. A
    word's ``form`` is its most frequent neighbour, with ties broken by code point order, provided
    that neighbour occurs at least ``dominance`` times as often; otherwise it is null. ``root`` is
    the last word in the chain of forms.

    Null and empty texts contribute no words, texts are never truncated, and duplicate rows are all
    counted. Only the ``text`` column is read. Empty input gives empty output.
    """
    if dominance <= 1:
        raise ValueError("a form has to be more frequent than its variant")
    with tasks.working_tables(docs_df.sparkSession, "spelling") as scratch:
        words_df = scratch.keep(count_words(docs_df, vocabulary))
        pairs_df = scratch.keep(find_single_edit_pairs(words_df, scratch, scheme))
        symmetric_pairs_df = pairs_df.union(pairs_df.select("other", "word"))
        pairs_with_counts_df = lookup_join(
            symmetric_pairs_df, words_df.toDF("other", "other_n"), "other"
        )
        neighbours_df = pairs_with_counts_df.groupBy("word").agg(
            F.count("*").alias("n_near"),
            F.max("other_n").alias("best_n"),
            F.min_by("other", F.struct(-F.col("other_n"), "other")).alias("best"),
        )
        is_variant = F.col("best_n") >= dominance * F.col("n")
        forest_df = words_df.join(neighbours_df, "word", "left").select(
            F.col("word").alias("node"),
            F.when(is_variant, F.col("best")).alias("parent"),
            F.lit("").alias("label"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, F.col("best_n")).alias("form_n"),
        )
        root_paths_df = with_root_paths(scratch.keep(forest_df), "", scratch)
        columns = "node AS word", "parent AS form", "root", "n", "n_near", "form_n"
        return materialize(root_paths_df.selectExpr(*columns), "variants")


def count_words(
    docs_df: DataFrame, vocabulary: VocabularyConfig = VocabularyConfig()
) -> DataFrame:
    """Return (word, n) with A-Z lowercased. Counts are partially aggregated before the shuffle."""
    pattern = F.lit(f"{vocabulary.letter}{{{vocabulary.min_length},}}")
    words_df = docs_df.select(
        F.explode_outer(F.regexp_extract_all(documents.text(), pattern, 0))
    )
    counts_df = words_df.groupBy(fold_case(F.col("col")).alias("word")).agg(
        F.count("col").alias("n")
    )
    return counts_df.where(F.col("n") >= max(vocabulary.min_count, 1))


def fold_case(word: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the word is pure ASCII."""
    is_ascii = F.octet_length(word) == F.length(word)
    translated = F.translate(word, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(word)).otherwise(translated)


def find_single_edit_pairs(
    words_df: DataFrame, scratch: Scratch, scheme: PartEnumConfig = PartEnumConfig()
) -> DataFrame:
    """Return each (word, other) pair at edit distance 1 once. Expects materialized, distinct words."""
    repartitioned_df = words_df.select("word").repartition(
        get_shuffle_partitions(words_df.sparkSession), "word"
    )
    pending_df = _generate_signatures(
        scratch.keep(_with_part_hashes(repartitioned_df, scheme)), scheme
    )
    finished_dfs = []
    while True:
        splittable_df = pending_df.where("shorter - front - back > 1")
        hot_keys_df = scratch.keep(
            splittable_df.groupBy("key").count().where(f"count > {scheme.crowd}")
        )
        finished_dfs.append(
            lookup_join(pending_df, hot_keys_df, "key", "left_anti", frequency="count")
        )
        if hot_keys_df.isEmpty():
            break
        pending_df = scratch.keep(
            lookup_join(pending_df, hot_keys_df, "key", "left_semi", frequency="count")
        )
        pending_df = pending_df.select(
            "word", "shorter", F.inline(F.array(*_build_half_signatures()))
        )

    # One byte of each half's hash prunes most candidates before the edit distance is computed.
    prefix_byte, suffix_byte = (
        half["key"].bitwiseAND(255) for half in _build_half_signatures()
    )
    filter_cols = F.expr("length(word) - shorter AS excess"), (
        prefix_byte * 256 + suffix_byte
    ).alias("halves")
    left_df = union_all(finished_dfs).select("key", "word", *filter_cols)
    right_df = left_df.toDF("key", "other", "other_excess", "other_halves").hint(
        "merge"
    )
    is_single_edit = """((halves ^ other_halves) < 256 OR ((halves ^ other_halves) & 255) = 0)
        AND (excess < other_excess OR excess + other_excess = 0 AND word < other)
        AND levenshtein(word, other, 1) = 1"""
    return (
        left_df.join(right_df, "key")
        .where(is_single_edit)
        .select("word", "other")
        .distinct()
    )


def _with_part_hashes(words_df: DataFrame, scheme: PartEnumConfig) -> DataFrame:
    """Add a ``parts`` array holding the XOR of the word's dimension hashes in each part."""
    num_parts = scheme.partitions * scheme.parts
    dimensions_sql = """flatten(transform(array_distinct(split(word, '')), letter -> transform(
        sequence(1, length(word) - length(replace(word, letter))), k -> xxhash64(letter, k))))"""
    parts_sql = f"""transform(sequence(0, {num_parts - 1}), part -> aggregate(
        filter(dimensions, hash -> pmod(hash, {num_parts}) = part), 0L, (sum, hash) -> sum ^ hash))"""
    vectors_df = with_columns_once(words_df, dimensions=F.expr(dimensions_sql))
    return vectors_df.select("word", F.expr(parts_sql).alias("parts"))


def _generate_signatures(words_df: DataFrame, scheme: PartEnumConfig) -> DataFrame:
    """Return one row per word and signature. The join ``key`` includes a pair's ``shorter`` length.

    Words with the same key share a prefix of ``front`` letters and a suffix of ``back`` letters.
    """
    # Match equal-length words at Hamming distance 2, and longer or shorter words at distance 1.
    signature_specs = [
        F.struct(
            F.lit(length_diff).alias("excess"),
            F.lit(sum(1 << part for part in subset)).alias("subset"),
        )
        for length_diff, distance in ((0, 2), (0, 1), (1, 1))
        for subset in scheme.subsets(distance)
    ]
    # Use one expression for all signatures: one each would generate too much code for the JVM to compile.
    num_parts = scheme.partitions * scheme.parts
    masked_parts = [
        f"parts[{part}] * getbit(bigint(subset), {part})" for part in range(num_parts)
    ]
    exploded_df = words_df.withColumn("size", F.length("word")).select(
        "*", F.inline(F.array(*signature_specs))
    )
    key_sql = f"xxhash64(size - excess, subset, {', '.join(masked_parts)}) AS key"
    return exploded_df.selectExpr(
        "word", key_sql, "size - excess AS shorter", "0 AS front", "0 AS back"
    )


def _build_half_signatures() -> tuple[Column, Column]:
    """Build two (key, front, back) structs: one extending the prefix and one the suffix.

    Each adds half of the unmatched letters. Words one edit apart with the same key share at least
    one of the two.
    """

    def build_signature(
        letters: Column, prefix_length: Column, suffix_length: Column
    ) -> Column:
        key = F.xxhash64("key", prefix_length, letters)
        return F.struct(
            key.alias("key"), prefix_length.alias("front"), suffix_length.alias("back")
        )

    unmatched_length = F.expr("shorter - front - back")
    prefix_length = F.col("front") + F.shiftright(unmatched_length, 1)
    suffix_length = F.col("back") + F.shiftright(unmatched_length + 1, 1)
    prefix_signature = build_signature(
        F.left("word", prefix_length), prefix_length, F.col("back")
    )
    suffix_signature = build_signature(
        F.right("word", suffix_length), F.col("front"), suffix_length
    )
    return prefix_signature, suffix_signature
