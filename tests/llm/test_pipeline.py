"""Stage-by-stage tests of the corpus pipeline on a synthetic corpus with injected defects."""

from collections import Counter

import pytest

import corpus_pipeline
from churnforge.runtime.scratch import materialize
from churnforge.sources.tables import load_raw_table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    replace_random_words,
    generate_prose,
    add_colliding_columns,
    write_table,
)
from tests.support.compare import assert_same_rows, rows_of

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    question = generate_prose(999, 30)
    texts = {
        doc_id: generate_prose(doc_id, 30_000 if doc_id == 0 else 200)
        for doc_id in range(60)
    }
    clean_ids = set(texts)
    low_quality = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(500, 200).upper(),
                generate_prose(501, 200).replace(" ", "$$$ "),
            ],
            100,
        )
    )
    duplicates = {200: texts[1], 201: replace_random_words(texts[2], 2, 0)}
    contaminated = {300: f"{generate_prose(600, 100)} {question}"}
    texts |= low_quality | duplicates | contaminated
    rows = [
        (n, text, [None, "en"][n % 2], [None, "a", "b"][n % 3])
        for n, text in texts.items()
    ]
    write_table(tmp_path, "benchmark", [(1, question), (None, None)], BENCHMARK_SCHEMA)
    data_dir = write_table(
        tmp_path,
        "documents",
        [*rows, rows[3], (None, generate_prose(700, 200), "en", "a")],
    )

    docs = add_colliding_columns(load_raw_table(spark, data_dir, "documents"))
    rows_by_stage = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.columns == columns + (
            ["shard", "slot"] if name == "sharding" else []
        )
        rows_by_stage[name] = assert_colliding_columns_preserved(docs)
    ids_by_stage = {
        name: Counter(row["doc_id"] for row in rows)
        for name, rows in rows_by_stage.items()
    }
    assert ids_by_stage["quality"] == Counter(
        [*clean_ids, *duplicates, *contaminated, 3, None]
    )
    assert ids_by_stage["near_dedup"] == Counter([*clean_ids, *contaminated, None])
    assert ids_by_stage["decontamination"] == Counter([*clean_ids, None])
    assert (
        ids_by_stage["sharding"]
        == ids_by_stage["mixing"]
        != ids_by_stage["decontamination"]
    )

    def count_words_by_source(rows):
        return Counter(row["source"] for row in rows for _ in row["text"].split())

    targets = brute_force.compute_mix_targets(
        count_words_by_source(rows_by_stage["decontamination"])
    )
    assert dict(count_words_by_source(rows_by_stage["sharding"])) == pytest.approx(
        targets, abs=0.5001
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows_by_stage["sharding"])


def test_cli_publishes_pipeline_output(spark, small_dir, output, capsys):
    result_df = corpus_pipeline.run(spark, small_dir)
    shard_sizes = Counter(row.shard for row in result_df.collect())
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    corpus_pipeline.main(["--input", small_dir, "--output", output])
    published_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert_same_rows(
        rows_of(published_df.select(*result_df.columns)), rows_of(result_df)
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "benchmark", [], BENCHMARK_SCHEMA)
    assert (
        corpus_pipeline.run(spark, write_table(tmp_path, "documents", [])).collect()
        == []
    )
