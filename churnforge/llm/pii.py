"""PII detection and redaction using gradient-boosted trees over candidate spans.

Strict patterns match definite PII. Loose patterns generate many more candidate spans, which may overlap. The trees
score these on format and context features, and a per-kind threshold, calibrated on held-out text, filters them.
The fitted trees are compiled to a SQL expression, so inference is a single pass using only built-in functions.

Supports `pii_candidates.KINDS`. Names and postal addresses have no fixed format to match and are not detected.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from churnforge.llm.documents import text_or_empty
from churnforge.llm.pii_candidates import (
    KINDS,
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    bound,
    candidates,
    features,
    running,
)
from churnforge.operators.selection import unique_column_name
from churnforge.runtime.scratch import checkpoint

_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class Detector:
    """A fitted model: a SQL expression scoring a `candidate` struct from 0 to 1, and a score threshold per kind."""

    score_sql: str
    thresholds: Mapping[str, float]


def fit_detector(
    labelled_df: DataFrame,
    max_texts: int = 50_000,
    miss_cost: float = 2.0,
    num_trees: int = 12,
    max_depth: int = 5,
) -> Detector:
    """Fit a detector on up to `max_texts` hash-sampled rows of `text` and ground-truth `spans` (`kind, start, end`).

    A candidate is positive if it exactly matches a ground-truth span. The trees are trained on 75% of the texts.
    The rest are used to choose the minimum-cost threshold for each kind, where a false negative costs `miss_cost`
    times as much as a false positive. Null `spans` are treated as empty. Raises ValueError unless the training
    split has both positive and negative candidates.
    """
    sample_df = (
        labelled_df.select(text_or_empty().alias("text"), "spans")
        .orderBy(F.xxhash64("text"))
        .limit(max_texts)
    )
    candidates_df = sample_df.select(
        "*", F.explode(candidates(F.col("text"), LOOSE_GENERATORS)).alias("candidate")
    )
    is_positive = "exists(spans, s -> s.kind = candidate.kind AND s.start = candidate.start AND s.end = candidate.end)"
    examples_df = checkpoint(
        candidates_df.select(
            F.struct(
                "candidate.kind", features(F.col("candidate")).alias("features")
            ).alias("candidate"),
            F.expr(f"if({is_positive}, 1D, 0D)").alias("label"),
            (F.pmod(F.hash("text"), F.lit(_HOLDOUT_MODULUS)) == 0).alias("held_out"),
        )
    )
    train_df = examples_df.filter("NOT held_out").select(
        array_to_vector("candidate.features").alias("features"), "label"
    )
    if train_df.agg(F.min("label"), F.max("label")).first() != (0, 1):
        raise ValueError("the labelled texts must give both right and wrong candidates")
    model = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.5,
        minInstancesPerNode=5,
        seed=0,
    ).fit(train_df)
    terms = (
        f"{weight!r}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights)
    )
    score_sql = f"1 / (1 + exp(-2 * ({' + '.join(terms)})))"

    by_score = examples_df.filter("held_out").groupBy(
        "candidate.kind", F.expr(score_sql).alias("score")
    )
    label_counts = sorted(
        by_score.agg(
            F.sum("label").alias("right"), F.sum(1 - F.col("label")).alias("wrong")
        ).collect()
    )
    by_kind = {
        kind: [row for row in label_counts if row.kind == kind] for kind in KINDS
    }
    return Detector(
        score_sql,
        {kind: _min_cost_threshold(rows, miss_cost) for kind, rows in by_kind.items()},
    )


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add `pii_spans`: the PII in `text` as `kind, start, end, certain, score` structs, sorted by start.

    Offsets are zero-based code points and `end` is exclusive. Every well-formed strict match is included as
    `certain` with score 1. A candidate that meets its threshold is included unless an earlier span contains it, so
    only the best candidate for a given range is kept. Spans may still partially overlap.

    Null and empty texts have no spans. Rows are processed independently. Empty input produces empty output.
    """
    return _with_spans(docs, "pii_spans", detector)


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each `detect_pii` span in `text` with a placeholder for its kind, e.g. `[EMAIL]`. Nulls stay null.

    Overlapping spans are merged into one placeholder, using the kind of the first span.
    """
    spans_col = unique_column_name("spans", docs)
    text, spans = F.col("text"), F.col(spans_col)

    def replace_spans(ends: Column) -> Column:
        # A span starts a new redacted region only if all preceding spans have ended by its start.
        def build_segment(span: Column, i: Column) -> Column:
            prefix = F.substr(text, ends[i] + 1, span["start"] - ends[i])
            return F.when(
                span["start"] >= ends[i],
                F.concat(prefix, F.format_string("[%S]", span["kind"])),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            F.substr(text, F.array_max(ends) + 1),
        )

    redacted = bound(F.array_prepend(F.sort_array(spans["end"]), 0), replace_spans)
    return (
        _with_spans(docs, spans_col, detector)
        .withColumn("text", redacted)
        .drop(spans_col)
    )


def _with_spans(docs: DataFrame, output_col: str, detector: Detector) -> DataFrame:
    with_score = F.expr(
        f"candidate -> named_struct('found', candidate, 'score', {detector.score_sql})"
    )
    thresholds = F.create_map(
        *(F.lit(part) for item in detector.thresholds.items() for part in item)
    )

    def score_and_filter(matches: Column) -> Column:
        featurized = F.transform(
            matches, lambda c: c.withField("features", features(c))
        )
        scored = F.call_function("transform", featurized, with_score)
        return F.filter(scored, lambda c: c["score"] >= thresholds[c["found"]["kind"]])

    loose_matches = candidates(text_or_empty(), LOOSE_GENERATORS, score_and_filter)
    strict_matches = F.filter(
        candidates(text_or_empty(), STRICT_GENERATORS), lambda c: c["well_formed"]
    )
    sortable_spans = F.concat(
        F.transform(strict_matches, lambda c: _sortable_span(c, True, F.lit(1.0))),
        F.transform(
            loose_matches, lambda c: _sortable_span(c["found"], False, c["score"])
        ),
    )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: span["certain"]
                | (i == 0)
                | (span["end"] > F.get(max_ends, i - 1)),
            )

        return bound(
            bound(
                spans["end"],
                lambda ends: running(ends, lambda acc, x: F.greatest(acc, x)),
            ),
            filter_by_end,
        )

    return docs.withColumn(
        output_col, bound(F.sort_array(sortable_spans)["span"], drop_nested_spans)
    )


def _sortable_span(candidate: Column, certain: bool, score: Column) -> Column:
    """Wrap a `span` with leading sort keys: start, then longest first, certain first and highest score first."""
    span_fields = [candidate[field].alias(field) for field in ("kind", "start", "end")]
    span = F.struct(*span_fields, F.lit(certain).alias("certain"), score.alias("score"))
    sort_keys = {
        "start": candidate["start"],
        "longer": -candidate["end"],
        "doubted": F.lit(not certain),
        "surer": -score,
    }
    return F.struct(
        *(key.alias(name) for name, key in sort_keys.items()), span.alias("span")
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert an MLlib regression tree's debug string lines, starting at the root, to nested SQL conditionals."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: (\S+)", line):
        return f"{leaf[1]}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(candidate.features[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"


def _min_cost_threshold(label_counts: Sequence[Row], miss_cost: float) -> float:
    """Return the lowest-cost midpoint between adjacent scores. `label_counts` must be sorted by ascending score."""
    costs = list(
        accumulate(
            (miss_cost * row.right - row.wrong for row in label_counts), initial=0
        )
    )
    scores = [0.0, *(row.score for row in label_counts), 1.0]
    best_idx = costs.index(min(costs))
    return (scores[best_idx] + scores[best_idx + 1]) / 2
