"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shuffle.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in shared storage and
read back, so losing an executor requires recomputing at most the current stage.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.decontamination import drop_contaminated
from churnforge.llm.mixing import mix_sources, cyclic_weights
from churnforge.llm.near_dedup import NearDuplicateConfig, drop_near_duplicates
from churnforge.llm.quality import drop_low_quality, fit_language_profiles
from churnforge.llm.queries import SHARDS, SOURCE_WEIGHTS
from churnforge.llm.sharding import shuffle_into_shards, write_shards
from churnforge.llm.staging import stage
from churnforge.runtime.session import build_session
from churnforge.sources.runs import publish
from churnforge.sources.tables import load_raw_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are too repetitive or match none of the corpus's language profiles."""
    return drop_low_quality(docs, fit_language_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on 5-word shingles."""
    return drop_near_duplicates(
        docs, NearDuplicateConfig(shingle_words=5, threshold=0.8)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, load_raw_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its word budget. One document per source may be truncated."""
    mixed_df = mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS))
    return (
        mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents and add `shard` and `slot` columns."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = load_raw_table(spark, sf_dir, "documents")
    for name, transform in stages:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`.

    The first stage drops null and blank texts, and the second drops duplicate rows. Nulls in other columns and extra
    columns pass through, except that the last stage overwrites `shard` and `slot`. Empty input produces empty output.
    """
    return _apply_stages(STAGES, spark, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, publish one directory per shard and print the output path."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="a folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the location at which the shards are published"
    )
    parser.add_argument(
        "--shards", type=int, default=SHARDS, help="how many shards to make"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        "churnforge corpus pipeline"
    )
    with publish(spark, args.output) as output_run:
        write_shards(
            _apply_stages(STAGES[:-1], spark, args.input),
            output_run.path("shards"),
            args.shards,
        )
    print(output_run.path("shards"))


if __name__ == "__main__":
    main()
