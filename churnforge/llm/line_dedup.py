"""Deduplicate lines across documents using only DataFrame functions.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and position, so a single
window pass sees each line's first occurrence before its duplicates. The result is one run-length encoded keep
bitmap per document, which can be stored and applied to the texts later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.llm.documents import document_key, lower_ascii, text_or_empty
from churnforge.llm.staging import stage
from churnforge.operators.selection import unique_column_name
from churnforge.runtime import limits
from churnforge.runtime.scratch import checkpoint

MIN_CHARS = 10

_WHITE_SPACE = " \t\n\x0b\f\r"
# A line hash is a hot key if its row count exceeds the average partition size divided by this value.
_SALTS_PER_PARTITION = 4


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return one row per distinct document, with `document` (its key), `n_lines`, `n_dropped` and `keep_runs`.

    `keep_runs` encodes the lines to keep as runs from `start` (zero-based) to `stop` (exclusive). Lines are split
    on line feeds and compared by MD5 after trimming ASCII whitespace and lowercasing A to Z. A line of at least
    `min_chars` characters is kept only in the first document that contains it, including any repeats within that
    document. Shorter lines are always kept.

    A null or empty text counts as one empty line. Documents are ordered by `document_key`: ascending id, nulls
    last. Rows with the same id and text count as one document. Empty input produces empty output.
    """
    line_hashes = F.transform(
        _strip_lines(_split_lines()), lambda line: _line_hash(line, min_chars)
    )
    hashed = stage(
        docs.select(document_key().alias("document"), line_hashes.alias("hashes")),
        "line-hashes",
    )
    occurrences = hashed.select(
        "document", F.posexplode("hashes").alias("position", "hash")
    ).filter("hash IS NOT NULL")
    # A sentinel position after the last line guarantees a row for every document and terminates its last run.
    sentinels = hashed.select("document", F.size("hashes").alias("position"))
    gaps = (
        _find_duplicate_occurrences(occurrences)
        .unionByName(sentinels)
        .groupBy("document")
    )
    return gaps.agg(F.sort_array(F.collect_set("position")).alias("gaps")).selectExpr(
        "document",
        "bigint(element_at(gaps, -1)) AS n_lines",
        "bigint(size(gaps) - 1) AS n_dropped",
        """filter(
            transform(gaps, (gap, i) -> named_struct('start', if(i = 0, 0, gaps[i - 1] + 1), 'stop', gap)),
            run -> run.start < run.stop
        ) AS keep_runs""",
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each `text` to the lines that its bitmap keeps, and add `n_lines` and `n_dropped`.

    All rows are preserved, including duplicates. A text with every line dropped becomes empty, and a null text
    stays null. A document without a bitmap keeps its text and gets null counts.
    """
    join_key = unique_column_name("document", docs)
    bitmap_col = unique_column_name("bitmap", docs)
    bitmap_structs = bitmaps.select(
        F.col("document").alias(join_key),
        F.struct("n_lines", "n_dropped", "keep_runs").alias(bitmap_col),
    )
    bitmap = F.col(bitmap_col)

    def rebuild_text(lines: Column) -> Column:
        runs = F.transform(
            bitmap["keep_runs"],
            lambda run: F.slice(lines, run.start + 1, run.stop - run.start),
        )
        return F.array_join(F.flatten(runs), "\n")

    # Wrap the lines in a single-element array so the text is split once rather than once per run.
    text = F.when(
        bitmap["n_dropped"] > 0, F.transform(F.array(_split_lines()), rebuild_text)[0]
    ).otherwise(F.col("text"))
    joined = docs.withColumn(join_key, document_key()).join(
        stage(bitmap_structs, "bitmaps"), join_key, "left"
    )
    counts = {field: bitmap[field] for field in ("n_lines", "n_dropped")}
    return joined.withColumns({"text": text, **counts}).drop(join_key, bitmap_col)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _strip_lines(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.trim(line, F.lit(_WHITE_SPACE)))


def _line_hash(line: Column, min_chars: int) -> Column:
    """Return the MD5 of the lowercased line, or null if the line is too short to deduplicate."""
    return F.when(F.length(line) >= min_chars, F.unhex(F.md5(lower_ascii(line))))


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the `document` and `position` of each occurrence outside the first document containing its hash.

    Hot keys are salted so they can be spread across range partitions. Their first document comes from a partial
    aggregate instead of the window function. The number of hot keys is bounded by the partition count.
    """
    num_partitions = limits.get_shuffle_partitions(occurrences.sparkSession)
    rows_per_salt = occurrences.count() // (_SALTS_PER_PARTITION * num_partitions) + 1
    num_salts = F.ceil(F.count("*") / rows_per_salt).alias("stripes")
    hot_keys = checkpoint(
        occurrences.groupBy("hash")
        .agg(num_salts, F.min("document").alias("first"))
        .filter("stripes > 1")
    )

    # The input partition id distinguishes even duplicate rows, and is stable across task retries.
    salt_hash = F.xxhash64("document", "position", F.spark_partition_id())
    salt = F.pmod(salt_hash, F.coalesce("stripes", F.lit(1)))
    salted = occurrences.join(F.broadcast(hot_keys), "hash", "left").withColumn(
        "stripe", salt
    )
    window_spec = Window.partitionBy("hash", "stripe").orderBy("document", "position")
    first_seen = F.first("document").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned = salted.repartitionByRange(num_partitions, "hash", "stripe")
    with_first_doc = partitioned.withColumn("first", F.coalesce("first", first_seen))
    return with_first_doc.filter("document != first").select("document", "position")
