"""Remove long duplicate passages by compacting a word-level de Bruijn graph.

Each sequence of k consecutive words (a k-mer) is an edge from the vertex of its first k - 1 words to that of its
last k - 1, and a document is a walk through the graph. The algorithm has three steps:

1. Match: find edges that occur more than once. Each later occurrence is matched with the edge's first
   occurrence, its *source*.
2. Compact: merge matches at shared vertices into maximal paths along which a walk does not diverge from its
   source's walk.
3. Verify: read the words at both locations of each path, and keep the path only if they match.

Shuffling one row per edge would cost several times the corpus size. Instead, as in genome assemblers, edges are
partitioned by their *minimizer*, the smallest hash of the short n-grams they contain. Identical edges share a
minimizer, and about a dozen consecutive edges usually do too, so they are shuffled as a single *segment*.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.values import total
from churnforge.llm.documents import DOCUMENT_KEY_TYPE, document_key, with_struct_fields
from churnforge.llm.staging import stage
from churnforge.llm.words import (
    TokenizedTexts,
    chain,
    expand_group_indices,
    list_array,
    run_bounds,
    sliding_reduce,
    struct_array,
    text_slices,
    text_udf,
)
from churnforge.operators.joins import join_lookup
from churnforge.operators.selection import unique_column_name
from churnforge.runtime import limits

K = 35

_MINIMIZER_WORDS = 8
# An edge is identified by its minimizer plus this many bytes of its own hash.
_TAG_BYTES = 6
_BUCKET_EDGES = 500_000
_BUCKETS_PER_PARTITION = 8
_SPANS_PER_BUNDLE = 4096
_MATCH_TYPE = (
    f"document {DOCUMENT_KEY_TYPE}, start int, stop int, source {DOCUMENT_KEY_TYPE}, shift int, "
    "minimizer bigint, tag bigint"
)
_CUT_TYPE = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>, text binary"


def find_repeated_passages(docs: DataFrame, k: int = K) -> DataFrame:
    """Return verified duplicates: words `[start, stop)` of `document` also occur in `source`, offset by `shift` words.

    Documents are identified by `document_key`. Each passage has at least `k` words, and together they cover every
    occurrence of every repeated k-mer, either as the duplicate or as its source.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts = docs.select(document_key().alias("document"), "text")
    paths = _compact_paths(_match_edges(texts, k)).withColumn(
        "stop", F.col("stop") + (k - 1)
    )
    return _verify_paths(stage(paths, "repeated-paths"), texts)


def remove_repeated_substrings(docs: DataFrame, k: int = K) -> DataFrame:
    """Remove from each `text` every sequence of `k` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including the
    first and repeats within one text. Surrounding text is unchanged. Adds `n_words` (before removal), `n_removed`, and
    `removed_spans` as zero-based word offsets with an exclusive `stop`.

    Texts shorter than `k` words are unchanged, and null text stays null. Ids may be null or duplicated. All rows are
    kept; a duplicate row counts as another occurrence of its words. Empty input produces empty output.
    """
    key_col = unique_column_name("document", docs)
    temp_col = unique_column_name("cut", docs)
    spans = _path_and_source_spans(find_repeated_passages(docs, k))
    # Keeping one span per start offset bounds a document's list by its length, no matter how often it is duplicated.
    longest_spans = spans.groupBy("document", "start").agg(F.max("stop").alias("stop"))
    spans_by_doc = longest_spans.groupBy(F.col("document").alias(key_col)).agg(
        F.collect_list(F.struct("start", "stop")).alias(temp_col)
    )
    joined = docs.withColumn(key_col, document_key()).join(
        stage(spans_by_doc, "repeated-spans"), key_col, "left"
    )
    deduplicated = joined.withColumn(
        temp_col, text_udf(_remove_spans, _CUT_TYPE)("text", temp_col)
    )
    fields = F.col(temp_col).withField(
        "text", F.coalesce(F.col(temp_col)["text"].cast("string"), "text")
    )
    return with_struct_fields(deduplicated, fields).drop(key_col, temp_col)


def _match_edges(texts: DataFrame, k: int) -> DataFrame:
    """Find runs of edges `[start, stop)` in `document` that also occur in `source`, offset by `shift` edges.

    Segments are hashed into buckets of bounded size. A hot minimizer with too many edges for one bucket is salted
    across several. Each bucket is matched locally, and a second pass matches only first occurrences across buckets.
    """
    minimizer_counts = texts.select("text").mapInArrow(
        partial(_count_minimizers, k), "minimizer bigint, edges bigint"
    )
    minimizer_counts = stage(minimizer_counts, "minimizers")
    edge_count = minimizer_counts.agg(total("edges")).first()[0]
    num_partitions = limits.get_shuffle_partitions(texts.sparkSession)
    num_buckets = max(
        _BUCKETS_PER_PARTITION * num_partitions, edge_count // _BUCKET_EDGES
    )
    num_salts = F.ceil(F.sum("edges") / (edge_count // num_buckets + 1)).alias("salts")
    hot_keys = minimizer_counts.groupBy("minimizer").agg(num_salts).filter("salts > 1")

    segment_schema = (
        f"minimizer bigint, document {DOCUMENT_KEY_TYPE}, start int, tags binary"
    )
    segments = join_lookup(
        texts.mapInArrow(partial(_extract_segments, k), segment_schema),
        hot_keys,
        ["minimizer"],
        "left",
    )
    # The input partition id distinguishes even duplicate rows and is stable across task retries.
    salt = F.pmod(
        F.xxhash64("document", "start", F.spark_partition_id()),
        F.coalesce("salts", F.lit(1)),
    )
    bucket = F.pmod(F.xxhash64("minimizer", salt), F.lit(num_buckets)).cast("int")
    bucketed = segments.withColumns(
        {"bucket": bucket, "salted": F.col("salts").isNotNull()}
    ).drop("salts")
    bucket_matches = (
        bucketed.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_match_bucket, _MATCH_TYPE)
    )
    bucket_matches = stage(bucket_matches, "repeated-edges")

    # An edge has at most one first occurrence per bucket, which bounds the size of each window partition.
    edge_window = Window.partitionBy("minimizer", "tag").orderBy("document", "start")
    cross_bucket_matches = bucket_matches.filter("source IS NULL").withColumns(
        {
            "source": F.first("document").over(edge_window),
            "shift": F.first("start").over(edge_window) - F.col("start"),
            "place": F.row_number().over(edge_window),
        }
    )
    matches = bucket_matches.filter("source IS NOT NULL").unionByName(
        cross_bucket_matches.filter("place > 1").drop("place")
    )
    return matches.drop("minimizer", "tag")


def _compact_paths(matches: DataFrame) -> DataFrame:
    """Merge runs of matched edges with the same document, source and shift into maximal paths.

    A path continues where one run ends at the vertex where the next begins. The unpaired vertices are the path
    endpoints, which alternate between opening and closing a path along the walk.
    """
    alignment_keys = ["document", "source", "shift"]
    # The distinct runs per alignment are bounded by the document length. No later step shuffles them again.
    runs = matches.distinct().repartition(*alignment_keys)
    run_starts = runs.groupBy(*alignment_keys, F.col("start").alias("vertex")).agg(
        F.count("*").alias("opens")
    )
    run_stops = runs.groupBy(*alignment_keys, F.col("stop").alias("vertex")).agg(
        F.count("*").alias("closes")
    )
    net_opens = F.zeroifnull("opens") - F.zeroifnull("closes")
    endpoints = run_starts.join(run_stops, [*alignment_keys, "vertex"], "full").filter(
        net_opens != 0
    )
    vertex_window = Window.partitionBy(*alignment_keys).orderBy("vertex")
    intervals = endpoints.withColumns(
        {
            "open": F.sum(net_opens).over(vertex_window),
            "stop": F.lead("vertex").over(vertex_window),
        }
    )
    return intervals.filter("open > 0").select(
        "document", F.col("vertex").alias("start"), "stop", "source", "shift"
    )


def _path_and_source_spans(paths: DataFrame) -> DataFrame:
    """Return the `document, start, stop` span of each path and of its source."""
    source_span_expr = (
        "struct(source AS document, start + shift AS start, stop + shift AS stop)"
    )
    return paths.selectExpr(
        f"inline(array(struct(document, start, stop), {source_span_expr}))"
    )


def _verify_paths(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep the paths whose words have the same digest in the document and in the source."""
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy("start", "stop")
    )
    spans = (
        _path_and_source_spans(paths)
        .distinct()
        .withColumn("bundle", F.floor(row_number / _SPANS_PER_BUNDLE))
    )
    bundles = spans.groupBy("document", "bundle").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    digest_udf = text_udf(
        _digest_spans, "array<struct<start: int, stop: int, digest: binary>>"
    )
    texts_with_spans = texts.join(stage(bundles, "spans-to-verify"), "document")
    hashed_spans = texts_with_spans.select(
        "document", digest_udf("text", "spans").alias("spans")
    )
    digests = stage(
        hashed_spans.select("document", F.inline("spans")).distinct(), "path-digests"
    )

    with_digest = paths.join(digests, ["document", "start", "stop"])
    with_source_span = with_digest.selectExpr(
        "*", "start + shift AS source_start", "stop + shift AS source_stop"
    )
    source_digests = digests.toDF("source", "source_start", "source_stop", "digest")
    return with_source_span.join(source_digests, source_digests.columns, "semi").select(
        *paths.columns
    )


def _compute_edges(
    words: TokenizedTexts, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each edge's first word index, hash and minimizer, plus the segment boundaries as edge indices."""
    word_hashes = words.hashes()
    minimizer_size = min(k, _MINIMIZER_WORDS)
    first_words, hashes = words.windows(word_hashes, k)
    minimizers = sliding_reduce(
        sliding_reduce(word_hashes, minimizer_size, chain),
        k - minimizer_size + 1,
        np.minimum,
    )[first_words]
    return (
        first_words,
        hashes,
        minimizers.view(np.int64),
        run_bounds(minimizers, words.owner[first_words]),
    )


def _count_minimizers(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in text_slices(batch["text"]):
            _, _, minimizers, bounds = _compute_edges(TokenizedTexts(texts), k)
            unique, inverse = np.unique(minimizers[bounds[:-1]], return_inverse=True)
            yield pa.record_batch(
                {
                    "minimizer": unique,
                    "edges": np.bincount(inverse, np.diff(bounds)).astype(int),
                }
            )


def _extract_segments(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in text_slices(batch["text"]):
            words = TokenizedTexts(texts)
            first_words, hashes, minimizers, bounds = _compute_edges(words, k)
            segment_starts = bounds[:-1]
            doc_idx = words.owner[first_words[segment_starts]]
            tags = (
                hashes.astype("<u8")
                .view(np.uint8)
                .reshape(-1, 8)[:, :_TAG_BYTES]
                .tobytes()
            )
            buffers = [
                None,
                pa.py_buffer((bounds * _TAG_BYTES).astype(np.int32)),
                pa.py_buffer(tags),
            ]
            columns = {
                "minimizer": minimizers[segment_starts],
                "document": batch["document"][row_slice].take(doc_idx),
                "start": (first_words[segment_starts] - words.first[doc_idx]).astype(
                    np.int32
                ),
                "tags": pa.Array.from_buffers(
                    pa.binary(), len(segment_starts), buffers
                ),
            }
            yield pa.record_batch(columns)


def _match_bucket(segments: pa.Table) -> pa.Table:
    """Match each duplicate edge to its first occurrence in the bucket, grouping matches into runs within segments.

    First occurrences of a salted minimizer's edges are also returned, with their tag and a null source.
    """
    segments = segments.take(
        pc.sort_indices(segments, [("document", "ascending"), ("start", "ascending")])
    )
    packed_tags = segments["tags"].to_pylist()
    segment_idx, edge_offsets = expand_group_indices(
        np.array([len(tags) // _TAG_BYTES for tags in packed_tags])
    )
    padded_tags = np.zeros((len(segment_idx), 8), np.uint8)
    padded_tags[:, :_TAG_BYTES] = np.frombuffer(
        b"".join(packed_tags), np.uint8
    ).reshape(-1, _TAG_BYTES)
    tags = padded_tags.view("<i8").ravel()
    minimizers = segments["minimizer"].to_numpy()[segment_idx]
    positions = segments["start"].to_numpy()[segment_idx] + edge_offsets

    edge_keys = chain(minimizers.view(np.uint64), tags.view(np.uint64))
    order = np.argsort(edge_keys)
    group_bounds = run_bounds(edge_keys[order])
    source_idx = np.empty_like(order)
    source_idx[order] = np.repeat(
        np.minimum.reduceat(order, group_bounds[:-1]), np.diff(group_bounds)
    )

    is_first = source_idx == np.arange(len(source_idx))
    dup_idx = np.flatnonzero(~is_first)
    match_bounds = run_bounds(
        segment_idx[dup_idx],
        dup_idx - np.arange(len(dup_idx)),
        segment_idx[source_idx[dup_idx]],
        source_idx[dup_idx] - dup_idx,
    )
    salted_first_idx = np.flatnonzero(
        is_first & segments["salted"].to_numpy()[segment_idx]
    )
    run_starts = np.concatenate([dup_idx[match_bounds[:-1]], salted_first_idx])
    run_lengths = np.concatenate(
        [np.diff(match_bounds), np.ones_like(salted_first_idx)]
    )
    is_unmatched = is_first[run_starts]
    columns = {
        "document": segments["document"].take(segment_idx[run_starts]),
        "start": positions[run_starts].astype(np.int32),
        "stop": (positions[run_starts] + run_lengths).astype(np.int32),
        "source": segments["document"].take(
            pa.array(segment_idx[source_idx[run_starts]], mask=is_unmatched)
        ),
        "shift": (positions[source_idx[run_starts]] - positions[run_starts]).astype(
            np.int32
        ),
        "minimizer": pa.array(minimizers[run_starts], mask=~is_unmatched),
        "tag": pa.array(tags[run_starts], mask=~is_unmatched),
    }
    return pa.table(columns)


def _digest_spans(texts: list[bytes], spans: pa.Array) -> pa.Array:
    words = TokenizedTexts([b" ".join(text.split()) for text in texts])
    first_words, widths = words.ranges(spans)
    byte_ranges = zip(
        words.starts[first_words].tolist(),
        words.ends[first_words + widths - 1].tolist(),
    )
    digests = [
        hashlib.blake2b(words.data[low:high], digest_size=16).digest()
        for low, high in byte_ranges
    ]
    start, stop = spans.flatten().flatten()
    hashed_spans = struct_array(
        start=start, stop=stop, digest=pa.array(digests, pa.binary())
    )
    return list_array(pc.list_value_length(spans).to_numpy(), hashed_spans)


def _remove_spans(texts: list[bytes], spans: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    covered_ranges = words.cover(*words.ranges(spans))
    return struct_array(
        n_words=words.counts,
        n_removed=words.covered_counts(*covered_ranges),
        removed_spans=words.spans(*covered_ranges),
        text=words.without(*covered_ranges),
    )
