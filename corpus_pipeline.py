"""Turn raw documents into packed training sequences. Each stage runs on the full output of the previous stage."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from leadsmith.llm.decontamination import drop_contaminated
from leadsmith.llm.exact_dedup import drop_exact_duplicates
from leadsmith.llm.queries import build_packing_plan, train_quality_model
from leadsmith.llm.simhash import drop_near_duplicates
from leadsmith.llm.tables import save
from leadsmith.plans.catalog import table
from leadsmith.runtime import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with null or empty text."""
    return train_quality_model(docs, table(spark, sf_dir, "labels")).keep_good(docs)


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that match apart from whitespace, keeping a single row with the lowest id per group."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping a single row with the lowest id per group."""
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where at least 5% of the words overlap the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk a position in a sequence of at most 2048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_similar_texts),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, saving each stage's output to the shared directory.

    Every stage except the last passes all columns through unchanged. All stages accept empty input.
    """
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
