"""Audit queries that run each operator on a full table with production settings, returning one row per input row.

Text and spans are reported as digests so that two runs can be compared without storing the corpus twice.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.decontamination import find_contamination
from churnforge.llm.documents import text_or_empty
from churnforge.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from churnforge.llm.mixing import plan_mix, cyclic_weights
from churnforge.llm.near_dedup import NearDuplicateConfig, group_near_duplicates
from churnforge.llm.pii import detect_pii, fit_detector
from churnforge.llm.pii_candidates import KINDS, STRICT_GENERATORS
from churnforge.llm.pii_examples import generate_synthetic_examples
from churnforge.llm.quality import evaluate_quality, fit_language_profiles
from churnforge.llm.sharding import write_shards
from churnforge.llm.site_templates import extract_main_text, find_templates
from churnforge.llm.substring_dedup import remove_repeated_substrings
from churnforge.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    extract_page_aliases,
    create_rule_table,
)
from churnforge.runtime.scratch import new_scratch_path
from churnforge.sources.tables import load_raw_table

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8


def _load_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return load_raw_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its site template removed."""
    pages = load_raw_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, find_templates(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_chars"
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matched items."""
    return find_contamination(
        _load_documents(spark, data_dir), load_raw_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to the aliases that pages declare."""
    pages = load_raw_table(spark, data_dir, "pages")
    classified = classify_urls(
        pages.select("page_id", "url"),
        create_rule_table(spark, URL_RULES),
        extract_page_aliases(pages),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document with cyclic source weights 5, 2, 1 and at most three repeats."""
    mix_plan = plan_mix(
        _load_documents(spark, data_dir, "source"), cyclic_weights(*SOURCE_WEIGHTS)
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using language profiles fitted on the corpus."""
    docs = _load_documents(spark, data_dir, "lang")
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    distance_cols = ["nearest_lang", "class_distance", "word_distance"]
    return evaluate_quality(docs, fit_language_profiles(docs)).select(
        "doc_id", *base_cols, "kept", *distance_cols
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by duplicate 35-grams, with a digest of the remaining words."""
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    deduplicated = remove_repeated_substrings(_load_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: counts and a digest of the spans flagged `certain`, and a list of all spans."""

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            label = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "label"
            )
            return F.struct(
                F.array_position(F.lit(list(KINDS)), span["kind"]), span["start"], label
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["label"], ","
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("pii_spans", lambda span: span["certain"])
    return detect_pii(
        _load_documents(spark, data_dir),
        fit_detector(generate_synthetic_examples(spark)),
    ).select(
        "doc_id",
        *(count_certain_spans(generator.kind) for generator in STRICT_GENERATORS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def shard_manifest(docs: DataFrame) -> DataFrame:
    """Write the documents to the shared scratch directory as `SHARDS` shuffled shards and return their manifest.

    Shards are balanced by row count. Changing the shard count rebuilds them all, so `grown_shard` is null.
    """
    return write_shards(
        docs, new_scratch_path(docs.sparkSession, "shards"), SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a seeded shuffle."""
    return shard_manifest(load_raw_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of a lower-id document's, with a digest of the rest."""
    docs = _load_documents(spark, data_dir)
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on 3-word shingles."""
    grouped = group_near_duplicates(
        _load_documents(spark, data_dir),
        NearDuplicateConfig(shingle_words=3, threshold=0.85),
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")
