"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns, regardless of name. See each operator's docstring for how it
handles null, empty and duplicate rows. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import host_rules, jaccard, mixing, plans, substrings
from tallyhouse.llm.shingles import SimilarityConfig
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import Scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, and all those from rejected sources."""
    return host_rules.filter_documents(docs, host="source")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Rows with null ids are kept."""
    return jaccard.deduplicate_documents(docs, SimilarityConfig(words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified text. Other documents, including null or empty ones, pass
    through unchanged.
    """
    wrapped_df = docs.select("doc_id", "text", F.struct("*").alias("given"))
    deduped_df = substrings.remove_duplicate_substrings(wrapped_df, plans.REPEAT_WINDOW)
    updated_row = F.col("given").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = F.when(F.col("n_removed") == 0, F.col("given")).otherwise(updated_row)
    filtered_df = deduped_df.where("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so each source, including null, reaches its target word share."""
    return mixing.mix(docs, mixing.cycling_weights(plans.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, duplicates included, and pack the token ids into training sequences."""
    return plans.pack_for_training(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing intermediate results as Parquet.

    The packing stage materializes its own output, so the token ids are written only once.
    """
    docs, (*upstream_stages, (_, final_stage)) = plans.read(spark, sf_dir), STAGES
    with Scratch(spark, "stages") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
