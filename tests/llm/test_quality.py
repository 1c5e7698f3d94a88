"""Tests for quality filtering on synthetic prose and deliberately corrupted versions of it."""

import numpy as np
import pytest

from churnforge.llm.quality import (
    drop_low_quality,
    jensen_shannon,
    evaluate_quality,
    fit_language_profiles,
)
from tests.llm.corpora import (
    COMMON_WORDS,
    DOCS_SCHEMA,
    assert_colliding_columns_preserved,
    make_df,
    get_executed_plan,
    generate_prose,
    add_colliding_columns,
)
from tests.support.compare import assert_same_rows, rows_of

DOCS_WITH_LANG_SCHEMA = f"{DOCS_SCHEMA}, lang string"
CLEAN_TEXT = generate_prose(999, 300)
LOW_QUALITY_TEXTS = {
    "shouting": CLEAN_TEXT.upper(),
    "symbols": CLEAN_TEXT.replace(" ", "### "),
    "menu": " | ".join(word for word in CLEAN_TEXT.split() if len(word) > 5),
    "numbers": " ".join(str(number**3) for number in range(200)),
    "keywords": " ".join(
        word
        for word in CLEAN_TEXT.split()
        if word.lower().strip(".") not in COMMON_WORDS["en"]
    ),
    "other script": CLEAN_TEXT.translate(
        {code_point: code_point + 0x3CF for code_point in range(97, 123)}
    ),
}


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (n, generate_prose(n, 150, lang), lang)
        for n, lang in enumerate(["en", "de"] * 40)
    ]
    # Half of the English rows are duplicates of a single low-quality text.
    rows += [
        (None, text, "en")
        for text in [
            *LOW_QUALITY_TEXTS.values(),
            *[LOW_QUALITY_TEXTS["symbols"]] * 40,
            None,
        ]
    ]
    return fit_language_profiles(
        add_colliding_columns(
            make_df(spark, [*rows, (0, CLEAN_TEXT, "rare")], DOCS_WITH_LANG_SCHEMA)
        )
    )


def test_profiles_contain_common_words_and_are_robust_to_noise(references):
    assert [profile.lang for profile in references] == ["de", "en"]
    for profile in references:
        assert set(COMMON_WORDS[profile.lang][:12]) <= set(profile.words)
        assert sum(profile.word_shares) == pytest.approx(1)
    german_shares, english_shares = (
        np.array(profile.class_shares) for profile in references
    )
    assert np.abs(german_shares - english_shares).max() < 0.02


def test_short_and_empty_texts_do_not_shrink_vocabulary(spark):
    rows = [(n, generate_prose(n, 150), "en") for n in range(12)]
    padding = [(None, text, "en") for text in (None, "", "The")] * 400
    baseline, padded = (
        fit_language_profiles(make_df(spark, input_rows, DOCS_WITH_LANG_SCHEMA))
        for input_rows in (rows, rows + padding)
    )
    assert len(padded[0].words) == 24
    assert padded == baseline


def test_rejects_low_quality_text_and_keeps_prose_regardless_of_language_label(
    spark, references
):
    clean_rows = [
        (CLEAN_TEXT, "en"),
        (CLEAN_TEXT, "de"),
        (CLEAN_TEXT, None),
        (generate_prose(5, 22), "en"),
        (generate_prose(6, 100_000, "de"), "de"),
    ]
    rows = [(0, text, "en") for text in LOW_QUALITY_TEXTS.values()] + [
        (1, *row) for row in clean_rows * 2
    ]
    evaluated_df = evaluate_quality(
        make_df(spark, rows, DOCS_WITH_LANG_SCHEMA), references
    )
    assert "Exchange" not in get_executed_plan(evaluated_df)
    assert set(rows_of(evaluated_df.select("doc_id", "base_failed", "kept"))) == {
        (0, False, False),
        (1, False, True),
    }
    assert evaluated_df.filter("doc_id = 1 AND n_words = 300").select(
        "nearest_lang"
    ).distinct().collect() == [("en",)]


def test_word_histogram_check_requires_long_text_and_known_language(spark, references):
    keywords = LOW_QUALITY_TEXTS["keywords"]
    rows = [
        (0, " ".join(keywords.split()[:40]), "en"),
        (1, keywords, "rare"),
        (2, keywords.upper(), "rare"),
    ]
    assert sorted(
        rows_of(
            drop_low_quality(
                make_df(spark, rows, DOCS_WITH_LANG_SCHEMA), references
            ).select("doc_id")
        )
    ) == [(0,), (1,)]


def transliterate(text: str, first_letter: str) -> str:
    """Lowercase the text and map a-z to the 26 code points starting at `first_letter`."""
    return text.lower().translate({97 + n: ord(first_letter) + n for n in range(26)})


def test_fits_profile_for_underrepresented_language(spark):
    rows = [(0, generate_prose(n, 150), "en") for n in range(12)] + [
        (0, "short", "en")
    ] * 15_000
    rows += [(1, transliterate(generate_prose(n, 150), "а"), "ru") for n in range(12)]
    docs = make_df(
        spark,
        [*rows, (2, transliterate(LOW_QUALITY_TEXTS["keywords"], "а"), "ru")],
        DOCS_WITH_LANG_SCHEMA,
    )
    profiles = fit_language_profiles(docs)
    assert (
        rows_of(drop_low_quality(docs, profiles).filter("lang = 'ru'").select("doc_id"))
        == [(1,)] * 12
    )
    assert [profile.lang for profile in profiles] == ["en", "ru"]


def test_fits_separate_profiles_for_over_a_thousand_languages(spark):
    rows = [
        (n, generate_prose(n % 10, 60).replace(" ", f"q{n // 10} "), str(n // 10))
        for n in range(11_000)
    ]
    profiles = fit_language_profiles(make_df(spark, rows, DOCS_WITH_LANG_SCHEMA))
    assert len(profiles) == 1100
    evaluated_rows = evaluate_quality(
        make_df(spark, rows[::97], DOCS_WITH_LANG_SCHEMA), profiles
    ).collect()
    assert all(row.kept and row.nearest_lang == row.lang for row in evaluated_rows)


def test_text_without_language_profile_is_not_rejected_for_its_script(
    spark, references
):
    texts = [
        *(transliterate(CLEAN_TEXT, letter) for letter in "аαა가ⴰ𐐨"),
        CLEAN_TEXT.replace("e", "ệ"),
    ]
    rows = [(1, text, "rare") for text in texts] + [
        (0, LOW_QUALITY_TEXTS[name], "rare") for name in ("numbers", "symbols")
    ]
    rows.append((0, transliterate("spam " * 50, "α"), "rare"))
    evaluated_df = evaluate_quality(
        make_df(spark, rows, DOCS_WITH_LANG_SCHEMA), references
    )
    assert set(rows_of(evaluated_df.select("doc_id", "kept"))) == {
        (0, False),
        (1, True),
    }

    greek_profiles = fit_language_profiles(
        make_df(
            spark,
            [(n, transliterate(generate_prose(n, 150), "α"), "el") for n in range(12)],
            DOCS_WITH_LANG_SCHEMA,
        )
    )
    assert (
        drop_low_quality(
            make_df(spark, [(0, CLEAN_TEXT, "en")], DOCS_WITH_LANG_SCHEMA),
            greek_profiles,
        ).count()
        == 1
    )


def test_falls_back_to_base_rules_without_profiles(spark):
    docs = add_colliding_columns(
        make_df(
            spark,
            enumerate([CLEAN_TEXT.upper(), generate_prose(1, 19), "spam " * 50, None]),
            DOCS_WITH_LANG_SCHEMA,
        ),
        "kept",
    )
    assert fit_language_profiles(docs) == []
    rows = assert_colliding_columns_preserved(evaluate_quality(docs, []))
    assert [(row["kept"], row["class_distance"]) for row in rows] == [
        (True, None),
        *[(False, None)] * 3,
    ]
    assert_same_rows(
        rows_of(drop_low_quality(docs, [])), rows_of(docs.filter("doc_id = 0"))
    )


def test_jensen_shannon_distance():
    assert jensen_shannon(np.array([[7, 0], [0, 2], [3, 3]]), [1, 0]) == pytest.approx(
        [0, 1, 0.557923]
    )
