"""Document quality filtering based on distance from per-language character and word distributions.

A reference profile holds a language's relative frequencies of character classes and top words, fitted on the corpus.
Documents are compared with the profiles by Jensen-Shannon distance. Short texts have more sampling noise, so the
thresholds loosen as texts get shorter, and the word histogram check is skipped below a minimum length.
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.llm.documents import with_struct_fields
from churnforge.llm.words import (
    ALPHANUMERIC,
    PUNCTUATION_TO_SPACE,
    TokenizedTexts,
    chain,
    expand_group_indices,
    list_array,
    struct_array,
    text_slices,
    text_udf,
)
from churnforge.operators.joins import join_lookup
from churnforge.operators.ordering import get_top_n_rows
from churnforge.operators.reshape import create_literal_df
from churnforge.operators.selection import unique_column_name

# Character classes, defined by each character's leading UTF-8 byte.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode() + bytes(range(0xC3, 0xCA)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "punctuation": b".,;:!?'\"()-",
    "symbol": b"#*$%&|<>",
    "other_sign": b"+/=@[\\]^_`{}~\xc2\xe2",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "other_alphabet": bytes(range(0xCA, 0xE2)),
    "east_asian": bytes(range(0xE3, 0xF0)),
    "pictograph": bytes(range(0xF0, 0x100)),
}
# UTF-8 continuation bytes map to a sentinel index one past the last class.
_CLASS_OF_BYTE = bytes(
    next(
        (n for n, members in enumerate(CHARACTER_CLASSES.values()) if value in members),
        len(CHARACTER_CLASSES),
    )
    for value in range(256)
)
_DIGIT, _SYMBOL = (list(CHARACTER_CLASSES).index(name) for name in ("digit", "symbol"))
_LATIN = [list(CHARACTER_CLASSES).index(name) for name in ("lower", "upper")]
_NOT_LATIN = [
    list(CHARACTER_CLASSES).index(name) for name in ("other_alphabet", "east_asian")
]
# Leading UTF-8 bytes of non-Latin script characters. Excludes symbols, emoji and the replacement character.
_OTHER_SCRIPT = re.compile(
    rb"[\xca-\xe1\xe3-\xee]|\xe2[\xb0-\xb7]|\xef(?!\xbf\xbd)|\xf0[^\x9f]"
)
_SPACES_AND_CONTINUATIONS = CHARACTER_CLASSES["space"] + bytes(range(0x80, 0xC0))
# Frequencies are aggregated as fixed-point integers to keep sums exact and bound the median's aggregation state.
_FREQUENCY_SCALE = 10_000
_QUALITY_RESULT_TYPE = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, nearest_lang string, class_distance double, word_distance double, kept boolean"
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's reference distributions. `word_shares` aligns with `words`, plus a final out-of-vocabulary bin."""

    lang: str | None
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds.

    The maximum distance for a text of `n` words is `sqrt(limit ** 2 + slack / n)`. The word histogram has many
    sparse bins, so it is checked only for texts with at least `min_histogram_words` words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    class_limit: float = 0.14
    class_slack: float = 0.8
    word_limit: float = 0.28
    word_slack: float = 4.0
    min_histogram_words: int = 50


def fit_language_profiles(
    docs: DataFrame, vocab_size: int = 24, min_texts: int = 10, min_words: int = 20
) -> list[LanguageProfile]:
    """Fit a profile for each `lang` value, including null, from all of its documents.

    A language needs at least `min_texts` distinct texts of `min_words` or more words, regardless of its share of the
    corpus. Distinct texts are weighted equally, so long texts and duplicates do not skew the frequencies. Character
    class frequencies are medians, which also makes them robust to low-quality documents.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), "text")
    eligible_df = (
        labelled_df.groupBy("lang").count().filter(F.col("count") >= min_texts)
    )
    langs = sorted(
        (row.lang for row in eligible_df.collect()),
        key=lambda lang: (lang is None, lang),
    )
    if not langs:
        return []
    language_ids_df = create_literal_df(
        docs.sparkSession, enumerate(langs), "language int, lang string"
    )
    texts = join_lookup(labelled_df, language_ids_df, ["lang"]).select(
        "language", "text"
    )

    vocabularies = _find_top_words(texts, len(langs), vocab_size)
    freqs_schema = "n_words bigint, classes array<int>, words array<int>"
    freqs = text_udf(
        partial(_relative_frequencies, vocabularies, vocab_size), freqs_schema
    )("text", "language")
    freqs_df = with_struct_fields(
        texts.withColumn("digest", F.xxhash64("text")), freqs
    ).drop("text")
    deduplicated_df = freqs_df.filter(F.col("n_words") >= min_words).distinct()
    stats_df = deduplicated_df.groupBy("language").agg(
        F.count("*").alias("texts"),
        F.array(
            *(F.median(F.col("classes")[n]) for n in range(len(CHARACTER_CLASSES)))
        ).alias("classes"),
        F.array(
            *(F.avg(F.col("words")[n]) / _FREQUENCY_SCALE for n in range(vocab_size))
        ).alias("words"),
    )
    references = []
    for row in sorted(stats_df.filter(F.col("texts") >= min_texts).collect()):
        vocabulary = vocabularies[row.language]
        class_shares = _normalize_counts(np.array(row.classes)).tolist()
        word_shares = row.words[: len(vocabulary)]
        oov_share = max(0.0, 1 - sum(word_shares))
        references.append(
            LanguageProfile(
                langs[row.language], class_shares, vocabulary, [*word_shares, oov_share]
            )
        )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a `kept` flag to each document, in one pass without a shuffle.

    Words are split on ASCII whitespace. The base metrics are `n_words`, `word_chars` (characters in words),
    `n_symbols` (count of `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words covered by n-grams that repeat within the text). `base_failed` flags texts that are too
    short or too repetitive.

    `class_distance` and `word_distance` range from 0 to 1 and are measured against the best-matching profile,
    `nearest_lang`, so a mislabelled `lang` does not cause rejection. If the document's `lang` has no profile, its
    vocabulary is unknown and only character classes are checked, with no penalty for its script: mostly Latin text
    is compared with Latin-script profiles, and text in any other script is not compared, since the classes cannot
    distinguish those scripts. If no profile is comparable, the distances are null and only the base rules apply.

    Null and blank texts have no words and fail. Rows are processed independently. Empty input produces empty output.
    """
    return with_struct_fields(docs, _quality_result(references, rules))


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with their columns unchanged."""
    result_col = unique_column_name("verdict", docs)
    return (
        docs.withColumn(result_col, _quality_result(references, rules))
        .filter(F.col(result_col)["kept"])
        .drop(result_col)
    )


def jensen_shannon(counts: np.ndarray, probabilities: Sequence[float]) -> np.ndarray:
    """Compute the base-2 Jensen-Shannon distance between each histogram row in `counts` and `probabilities`."""
    observed = _normalize_counts(counts)
    expected = np.asarray(probabilities)

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2,
            0,
            1,
        )
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _quality_result(
    references: Sequence[LanguageProfile], rules: QualityRules
) -> Column:
    return text_udf(partial(_evaluate_texts, references, rules), _QUALITY_RESULT_TYPE)(
        "text", F.col("lang").cast("string")
    )


def _find_top_words(
    texts: DataFrame, languages: int, vocab_size: int
) -> list[list[str]]:
    """Return the `vocab_size` most frequent words for each `language` ID in `range(languages)`."""
    word_counts_df = texts.mapInArrow(
        _count_words, "language int, word string, count bigint"
    )
    totals_df = word_counts_df.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )
    vocabularies = [[] for _ in range(languages)]
    for row in sorted(
        get_top_n_rows(
            totals_df, [F.desc("count"), "word"], vocab_size, ["language"]
        ).collect()
    ):
        vocabularies[row.language].append(row.word)
    return vocabularies


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counters = defaultdict(Counter)
        for rows, texts in text_slices(batch["text"]):
            for language, text in zip(batch["language"][rows].to_pylist(), texts):
                counters[language].update(
                    text.lower().translate(PUNCTUATION_TO_SPACE).split()
                )
        for language, counter in counters.items():
            columns = {
                "language": np.full(len(counter), language, np.int32),
                "word": pa.array(
                    [word.decode(errors="replace") for word in counter], pa.string()
                ),
                "count": pa.array(counter.values(), pa.int64()),
            }
            yield pa.record_batch(columns)


def _class_histograms(texts: list[bytes]) -> np.ndarray:
    """Count characters by class for each text. A digit run counts once, so a few long numbers cannot dominate."""
    histograms = []
    for text in texts:
        class_ids = np.frombuffer(text.translate(_CLASS_OF_BYTE), np.uint8)
        histograms.append(
            np.bincount(class_ids, minlength=len(CHARACTER_CLASSES) + 1)[:-1]
        )
        histograms[-1][_DIGIT] -= np.count_nonzero(
            (class_ids[1:] == _DIGIT) & (class_ids[:-1] == _DIGIT)
        )
    return np.array(histograms)


def _word_histograms(
    texts: list[bytes], vocabularies: Sequence[Sequence[str]]
) -> Iterator[np.ndarray]:
    """Yield a document-term count matrix per vocabulary, with out-of-vocabulary counts in the last column."""
    vocab_words = TokenizedTexts(
        [word.encode() for words in vocabularies for word in words],
        ALPHANUMERIC,
        lower=True,
    )
    if (vocab_words.counts != 1).any():
        raise ValueError("a common word must be one run of letters and digits")
    vocab_hashes, all_term_ids = np.unique(vocab_words.hashes(), return_inverse=True)
    words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    positions = np.searchsorted(vocab_hashes, hashes)
    in_vocab = np.append(vocab_hashes, np.uint64(0))[positions] == hashes
    # Count only the (word, text) pairs that occur, so memory does not grow with the number of languages.
    pair_keys, counts = np.unique(
        positions[in_vocab] * len(texts) + words.owner[in_vocab], return_counts=True
    )
    offsets = np.searchsorted(pair_keys, np.arange(len(vocab_hashes) + 1) * len(texts))
    for term_ids in np.split(
        all_term_ids, np.cumsum([len(vocabulary) for vocabulary in vocabularies])[:-1]
    ):
        col_indices, local_indices = expand_group_indices(
            offsets[term_ids + 1] - offsets[term_ids]
        )
        pair_indices = offsets[term_ids][col_indices] + local_indices
        term_counts = np.zeros((len(texts), len(term_ids)), np.int64)
        term_counts[pair_keys[pair_indices] % len(texts), col_indices] = counts[
            pair_indices
        ]
        yield np.column_stack([term_counts, words.counts - term_counts.sum(axis=1)])


def _relative_frequencies(
    vocabularies: Sequence[Sequence[str]],
    width: int,
    texts: list[bytes],
    languages: pa.Array,
) -> pa.Array:
    """Return each text's frequencies of character classes and its language's top words, scaled by `_FREQUENCY_SCALE`."""
    word_shares = np.zeros((len(texts), width))
    language_ids = np.unique(languages.to_numpy())
    for language, counts in zip(
        language_ids,
        _word_histograms(texts, [vocabularies[language] for language in language_ids]),
    ):
        language_mask = languages.to_numpy() == language
        word_shares[language_mask, : counts.shape[1] - 1] = _normalize_counts(counts)[
            language_mask, :-1
        ]

    def to_fixed_point(shares: np.ndarray) -> pa.Array:
        return list_array(
            np.full(len(texts), shares.shape[1]),
            np.rint(shares * _FREQUENCY_SCALE).astype(np.int32).ravel(),
        )

    class_shares = _normalize_counts(_class_histograms(texts))
    return struct_array(
        n_words=counts.sum(axis=1),
        classes=to_fixed_point(class_shares),
        words=to_fixed_point(word_shares),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    ngram_starts, hashes = words.windows(words.hashes(), ngram_size)
    ngram_keys = chain(words.owner[ngram_starts].astype(np.uint64), hashes)
    _, inverse, counts = np.unique(ngram_keys, return_inverse=True, return_counts=True)
    return words.covered_counts(
        *words.cover(ngram_starts[counts[inverse] > 1], ngram_size)
    )


def _latinized_histograms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return class histograms counting non-Latin letters as lowercase, and a mask of mostly non-Latin texts."""
    latinized, replacement_counts = zip(
        *(_OTHER_SCRIPT.subn(b"a", text) for text in texts)
    )
    class_counts = _class_histograms(list(latinized))
    return class_counts, 2 * np.array(replacement_counts) > class_counts[:, _LATIN].sum(
        axis=1
    )


def _is_latin(reference: LanguageProfile) -> bool:
    shares = np.asarray(reference.class_shares)
    return shares[_LATIN].sum() > shares[_NOT_LATIN].sum()


def _evaluate_texts(
    references: Sequence[LanguageProfile],
    rules: QualityRules,
    texts: list[bytes],
    langs: pa.Array,
) -> pa.Array:
    words = TokenizedTexts(texts)
    class_counts = _class_histograms(texts)
    repeat_counts = _count_repeated_words(words, rules.repeat_window)
    base_failed = (words.counts < rules.min_words) | (
        100 * repeat_counts > rules.max_repeat_percent * words.counts
    )

    known_langs = {reference.lang for reference in references}
    has_reference = np.array([lang in known_langs for lang in langs.to_pylist()])
    is_non_latin = np.zeros(len(texts), bool)
    if len(unknown_rows := np.flatnonzero(~has_reference)):
        class_counts[unknown_rows], is_non_latin[unknown_rows] = _latinized_histograms(
            [texts[row] for row in unknown_rows]
        )
    skip_script_check = has_reference | (class_counts[:, _LATIN].sum(axis=1) == 0)
    use_word_distance = has_reference & (words.counts >= rules.min_histogram_words)
    class_limit = np.sqrt(
        rules.class_limit**2 + rules.class_slack / np.maximum(words.counts, 1)
    )
    word_limit = np.sqrt(
        rules.word_limit**2 + rules.word_slack / np.maximum(words.counts, 1)
    )

    # Track each text's best match so far: its largest distance-to-limit ratio, class distance and word distance.
    best = np.full((3, len(texts)), np.inf)
    nearest_langs = np.full(len(texts), None)
    histograms = _word_histograms(texts, [reference.words for reference in references])
    for reference, histogram in zip(references, histograms):
        class_distance = jensen_shannon(class_counts, reference.class_shares)
        word_distance = jensen_shannon(histogram, reference.word_shares)
        distance_ratio = np.maximum(
            class_distance / class_limit, use_word_distance * word_distance / word_limit
        )
        is_comparable = skip_script_check | (~is_non_latin & _is_latin(reference))
        is_better = is_comparable & (distance_ratio < best[0]) & (words.counts > 0)
        best[:, is_better] = np.stack([distance_ratio, class_distance, word_distance])[
            :, is_better
        ]
        nearest_langs[is_better] = reference.lang

    is_unscored = np.isinf(best[0])
    return struct_array(
        n_words=words.counts,
        word_chars=np.array(
            [len(text.translate(None, _SPACES_AND_CONTINUATIONS)) for text in texts]
        ),
        n_symbols=class_counts[:, _SYMBOL],
        n_dup_lines=np.array([_count_duplicate_lines(text) for text in texts]),
        n_repeat_words=repeat_counts,
        base_failed=base_failed,
        nearest_lang=pa.array(nearest_langs, pa.string()),
        class_distance=pa.array(best[1], mask=is_unscored),
        word_distance=pa.array(best[2], mask=is_unscored),
        kept=~base_failed & (is_unscored | (best[0] <= 1)),
    )
