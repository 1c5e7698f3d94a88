"""Benchmark decontamination: detect and remove n-gram overlap between training documents and benchmark items.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. The hashes of all
benchmark word n-grams are broadcast. Each task hashes every n-gram in its documents, probes the index, and
verifies matches by comparing the actual words. The documents are never shuffled.

If the benchmark exceeds the broadcast limit, a Bloom filter that fits the limit is broadcast instead. Candidate
n-grams that pass the filter are verified with a join, so the corpus is searched once regardless of benchmark size.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.functions.values import total
from churnforge.llm.documents import DOCUMENT_KEY_TYPE, document_key, with_struct_fields
from churnforge.llm.staging import stage
from churnforge.llm.words import (
    ALPHANUMERIC,
    PUNCTUATION_TO_SPACE,
    TokenizedTexts,
    struct_array,
    text_slices,
    text_udf,
)
from churnforge.operators.joins import Lookup, join_lookup
from churnforge.operators.selection import unique_column_name
from churnforge.runtime import limits

WINDOW = 10

_HITS_TYPE = (
    "struct<n_words: bigint, n_hit: bigint, hit_spans: array<struct<start: int, stop: int>>, "
    "item_ids: array<string>, clean_text: binary>"
)
# Index size per benchmark word: a hash, an item index, two byte offsets and its share of the prefilter (`sieve`).
_INDEX_BYTES_PER_WORD = 36
_SIEVE_SLOTS_PER_WINDOW = 16
_BLOOM_BITS_PER_WINDOW = 4


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans`, `item_ids` and `clean_text` to each document.

    `benchmark` has `item_id` and `text` columns. Each item is split into n-grams of `window` words; a shorter,
    non-empty item is a single n-gram. A word is a hit if it falls inside a matching n-gram. `hit_spans` holds the
    matched ranges as zero-based word offsets, with `stop` exclusive. `item_ids` holds the distinct ids of the
    matched items as sorted strings. `clean_text` is the text with the matched spans removed.

    Null and blank texts have no words in either input, and a null text stays null. An item with a null id produces
    hits but is not listed. Rows are evaluated independently, so ids may be null or duplicated. Either input may be
    empty.
    """
    hits_col = unique_column_name("hits", docs)
    hits = F.col(hits_col).withField(
        "clean_text", F.coalesce(F.col(hits_col)["clean_text"].cast("string"), "text")
    )
    return with_struct_fields(_with_hits(docs, hits_col, benchmark, window), hits).drop(
        hits_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the documents in which `find_contamination` finds no hits, unchanged."""
    hits_col = unique_column_name("hits", docs)
    return (
        _with_hits(docs, hits_col, benchmark, window)
        .filter(F.col(hits_col)["n_hit"] == 0)
        .drop(hits_col)
    )


def _with_hits(
    docs: DataFrame, name: str, benchmark: DataFrame, window: int
) -> DataFrame:
    """Add the `find_contamination` columns as the struct column `name`; `clean_text` is null if there are no hits."""
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "string(item_id) AS item_id", "text"
    )
    num_words = F.regexp_count(
        "text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    ).cast("bigint")
    index_bytes = num_words * _INDEX_BYTES_PER_WORD + F.octet_length(
        F.concat_ws("", "item_id", "text")
    )
    if items.agg(total(index_bytes)).first()[0] <= limits.get_max_broadcast_bytes(
        docs.sparkSession
    ):
        index = docs.sparkSession.sparkContext.broadcast(
            _build_index(items.toArrow(), window)
        )
        return docs.withColumn(
            name, text_udf(partial(_scan_texts, index), _HITS_TYPE)("text")
        )

    join_key = unique_column_name("document", docs)
    matches = _find_hits_by_join(
        docs.select(document_key().alias("document"), "text"), items, window
    )
    match_structs = matches.select(
        F.col("document").alias(join_key), F.struct("spans", "item_ids").alias(name)
    )
    joined = join_lookup(
        docs.withColumn(join_key, document_key()), match_structs, [join_key], "left"
    )
    hits = text_udf(_hits_from_spans, _HITS_TYPE)(
        "text", F.col(name)["spans"], F.col(name)["item_ids"]
    )
    return joined.withColumn(name, hits).drop(join_key)


def _find_hits_by_join(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return the matched `spans` and `item_ids` for each `document` that contains a benchmark n-gram."""
    ngram_schema = (
        "item_id string, width bigint, cell bigint, bits bigint, wording binary"
    )
    ngrams = stage(
        items.mapInArrow(partial(_extract_benchmark_windows, window), ngram_schema),
        "benchmark-windows",
    )
    ngram_count, widths = ngrams.agg(F.count("*"), F.collect_set("width")).first()
    bloom = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(ngrams, ngram_count)
    )
    candidate_schema = (
        f"document {DOCUMENT_KEY_TYPE}, start bigint, stop bigint, wording binary"
    )
    candidates = stage(
        texts.mapInArrow(
            partial(_extract_candidate_windows, bloom, widths), candidate_schema
        ),
        "likely-windows",
    )

    # Join spans and item ids separately to avoid row fan-out when many items share an n-gram.
    lookup = Lookup(ngrams.select("wording", "item_id").distinct(), ["wording"])
    verified = lookup.join(candidates, "semi")
    item_matches = lookup.join(candidates.select("document", "wording").distinct())
    spans = verified.groupBy("document").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    return spans.join(
        item_matches.groupBy("document").agg(
            F.collect_set("item_id").alias("item_ids")
        ),
        "document",
    )


def _build_bloom_filter(ngrams: DataFrame, ngram_count: int) -> np.ndarray:
    """Build a Bloom filter by OR-ing `bits` per `cell`. Allocates one cell per n-gram, up to the broadcast limit."""
    bloom = np.zeros(
        max(
            1,
            min(ngram_count, limits.get_max_broadcast_bytes(ngrams.sparkSession) // 8),
        ),
        np.int64,
    )
    cells = (
        ngrams.groupBy((F.col("cell") % len(bloom)).alias("cell"))
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    bloom[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom


def _bloom_cells_and_masks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, return a value that selects its 64-bit Bloom filter cell, and the bitmask to set in it."""
    masks = np.zeros_like(hashes)
    for _ in range(_BLOOM_BITS_PER_WINDOW):
        masks |= np.uint64(1) << (hashes & np.uint64(63))
        hashes = hashes >> np.uint64(6)
    return hashes.view(np.int64), masks.view(np.int64)


def _window_texts(
    words: TokenizedTexts, start_indices: np.ndarray, widths: np.ndarray | int
) -> pa.Array:
    """Return the text of each n-gram, with words separated by a single space."""
    normalized = words.data.translate(PUNCTUATION_TO_SPACE)
    byte_ranges = zip(
        words.starts[start_indices].tolist(),
        words.ends[start_indices + widths - 1].tolist(),
    )
    return pa.array(
        [b" ".join(normalized[start:end].split()) for start, end in byte_ranges],
        pa.binary(),
    )


def _extract_benchmark_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch["text"]):
            words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
            start_indices, hashes = words.shingles(window)
            item_indices = words.owner[start_indices]
            widths = np.minimum(words.counts[item_indices], window)
            cells, masks = _bloom_cells_and_masks(hashes)
            columns = {
                "item_id": batch["item_id"][rows].take(item_indices),
                "width": widths,
                "cell": cells,
                "bits": masks,
                "wording": _window_texts(words, start_indices, widths),
            }
            yield pa.record_batch(columns)


def _extract_candidate_windows(
    bloom: Broadcast, widths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch["text"]):
            words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
            word_hashes = words.hashes()
            for width in widths:
                start_indices, hashes = words.windows(word_hashes, width)
                cells, masks = _bloom_cells_and_masks(hashes)
                start_indices = start_indices[
                    (bloom.value[cells % len(bloom.value)] & masks) == masks
                ]
                doc_indices = words.owner[start_indices]
                columns = {
                    "document": batch["document"][rows].take(doc_indices),
                    "start": start_indices - words.first[doc_indices],
                    "stop": start_indices - words.first[doc_indices] + width,
                    "wording": _window_texts(words, start_indices, width),
                }
                yield pa.record_batch(columns)


def _build_index(items: pa.Table, window: int) -> SimpleNamespace:
    """Build an index of benchmark n-grams sorted by hash, each with its item and its byte range in `data`.

    `sieve` is a prefilter, indexed by hash modulo its length, that rejects most document n-grams without a binary
    search.
    """
    words = TokenizedTexts(
        items["text"].cast(pa.binary()).to_pylist(), ALPHANUMERIC, lower=True
    )
    start_indices, hashes = words.shingles(window)
    order = np.argsort(hashes)
    start_indices = start_indices[order]
    hashes = hashes[order]
    item_indices = words.owner[start_indices]
    widths = np.minimum(words.counts[item_indices], window)
    prefilter = np.zeros(_SIEVE_SLOTS_PER_WINDOW * len(hashes) + 1, bool)
    prefilter[hashes % np.uint64(len(prefilter))] = True
    return SimpleNamespace(
        hashes=hashes,
        sieve=prefilter,
        widths=np.unique(widths).tolist(),
        item=item_indices.astype(np.int32),
        item_ids=items["item_id"].to_pylist(),
        data=words.data.translate(PUNCTUATION_TO_SPACE),
        starts=words.starts[start_indices].astype(np.uint32),
        ends=words.ends[start_indices + widths - 1].astype(np.uint32),
    )


def _verified_hits(
    words: TokenizedTexts, index: SimpleNamespace
) -> Iterator[tuple[int, int, set[str | None]]]:
    """Yield the start word index, width and item ids for each occurrence of a benchmark n-gram."""
    word_hashes = words.hashes()
    item_ids_by_ngram: dict[bytes, set[str | None]] = {}
    for width in index.widths:
        start_indices, hashes = words.windows(word_hashes, width)
        candidates = np.flatnonzero(index.sieve[hashes % np.uint64(len(index.sieve))])
        low, high = (
            np.searchsorted(index.hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        for start, *entry_bounds in np.stack(
            [start_indices[candidates], low, high], axis=1
        )[low < high].tolist():
            ngram = words.data[words.starts[start] : words.ends[start + width - 1]]
            if ngram not in item_ids_by_ngram:
                ngram_words = ngram.translate(PUNCTUATION_TO_SPACE).split()
                item_ids_by_ngram[ngram] = {
                    index.item_ids[index.item[entry]]
                    for entry in range(*entry_bounds)
                    if index.data[index.starts[entry] : index.ends[entry]].split()
                    == ngram_words
                }
            if item_ids_by_ngram[ngram]:
                yield start, width, item_ids_by_ngram[ngram]


def _scan_texts(index: Broadcast, texts: list[bytes]) -> pa.Array:
    words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
    matches, item_ids = [], [set() for _ in texts]
    for start, width, ids in _verified_hits(words, index.value):
        matches.append((start, width))
        item_ids[words.owner[start]] |= ids
    return _build_hit_structs(
        words,
        *np.array(matches, np.int64).reshape(-1, 2).T,
        (ids - {None} for ids in item_ids),
    )


def _hits_from_spans(
    texts: list[bytes], spans: pa.Array, item_ids: pa.Array
) -> pa.Array:
    words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
    return _build_hit_structs(
        words, *words.ranges(spans), (ids or () for ids in item_ids.to_pylist())
    )


def _build_hit_structs(
    words: TokenizedTexts,
    start_indices: np.ndarray,
    widths: np.ndarray,
    item_ids: Iterable[Iterable[str]],
) -> pa.Array:
    coverage = words.cover(start_indices, widths)
    return struct_array(
        n_words=words.counts,
        n_hit=words.covered_counts(*coverage),
        hit_spans=words.spans(*coverage),
        item_ids=pa.array([sorted(ids) for ids in item_ids], pa.list_(pa.string())),
        clean_text=words.without(*coverage),
    )
