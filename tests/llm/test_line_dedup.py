from churnforge.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    assert_native_plan,
    make_df,
    get_executed_plan,
    add_colliding_columns,
)
from tests.support.compare import assert_same_rows, rows_of

FOOTER = "All rights reserved"


def test_bitmaps_encode_retained_line_ranges(spark):
    first_text = f"{FOOTER}\nnine char\n{FOOTER}\nÉcole fermée\nten chars!"
    second_text = (
        f"own\n\t{FOOTER.upper()}\r\n{FOOTER}\nnine char\nécole fermée\n\nTen Chars!"
    )
    bitmaps_df = build_keep_bitmaps(
        make_df(spark, [(2, second_text), (1, first_text), (3, None)])
    )
    assert_native_plan(bitmaps_df)
    assert "rangepartitioning(hash" in get_executed_plan(
        bitmaps_df
    ) and "hashpartitioning(hash" not in get_executed_plan(bitmaps_df)
    assert sorted(
        bitmaps_df.select(
            "document.doc_id", "n_lines", "n_dropped", "keep_runs"
        ).collect()
    ) == [
        (1, 5, 0, [(0, 5)]),
        (2, 7, 3, [(0, 1), (3, 6)]),
        (3, 1, 0, [(0, 1)]),
    ]


def test_handles_skewed_lines_and_very_long_documents(spark):
    texts = {
        doc_id: f"{FOOTER}\nparagraph {doc_id // 2}\n{FOOTER}"
        for doc_id in range(5000, 0, -1)
    }
    texts[9000] = "\n".join(
        f"paragraph {i * (1 + i % 2 * 9999)}" for i in range(60_000)
    )
    docs = make_df(spark, texts.items()).repartition(4)
    deduped_rows = rows_of(apply_bitmaps(docs, build_keep_bitmaps(docs)))
    actual = [
        (doc_id, n_lines, n_dropped, brute_force.sha256(text))
        for doc_id, text, n_lines, n_dropped in deduped_rows
    ]
    assert_same_rows(actual, brute_force.find_repeated_lines(texts))


def test_handles_null_ids_duplicate_rows_and_colliding_columns(spark):
    rows = [
        (None, f"a\n{FOOTER}"),
        (7, FOOTER),
        (7, FOOTER),
        (8, FOOTER),
        (8, "other"),
        (9, None),
    ]
    docs = add_colliding_columns(make_df(spark, rows), "n_dropped")
    deduped_rows = assert_colliding_columns_preserved(
        apply_bitmaps(docs, build_keep_bitmaps(docs))
    )
    assert_same_rows(
        [(row["doc_id"], row["text"], row["n_dropped"]) for row in deduped_rows],
        [
            (None, "a", 1),
            (7, FOOTER, 0),
            (7, FOOTER, 0),
            (8, "", 1),
            (8, "other", 0),
            (9, None, 0),
        ],
    )
