"""Detect and redact PII by generating candidate spans and classifying them with gradient-boosted trees.

Strict rules match e-mail addresses, IPv4 addresses, valid card numbers and international phone numbers; those spans are
always kept. Looser patterns generate many more candidates, which are classified by format and context. The trees are
trained with MLlib and compiled to SQL, so a corpus is processed in a single scan with no Python UDFs or shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.columns import null_to_empty
from holdfast.llm.scratch import stored_briefly
from holdfast.llm.spans import (
    PREFILTER_PATTERN,
    FEATURES,
    PII_KINDS,
    base_spans_sql,
    candidate_spans_sql,
    let_sql,
    prefix_scan_sql,
)
from holdfast.llm.tree_rules import Split, parse_trees, tree_sql

# Score thresholds are multiples of 1 / N_STEPS.
N_STEPS = 100

_KIND_NAMES_SQL = f"array({', '.join(map(repr, PII_KINDS))})"


@dataclass(frozen=True)
class SpanModel:
    """Weighted trees and a minimum redaction score per PII kind. Candidates of kinds without one are never redacted."""

    trees: Sequence[tuple[float, Split | float]]
    thresholds: Mapping[str, float]

    def score_sql(self, span: str) -> str:
        margin = (
            " + ".join(
                f"{weight!r}D * {tree_sql(tree, 'seen')}" for weight, tree in self.trees
            )
            or "0D"
        )
        return let_sql("seen", f"{span}.features", f"1 / (1 + exp(-2 * ({margin})))")

    def threshold_sql(self, span: str) -> str:
        return f"array({', '.join(f'{self.thresholds.get(kind, 2.0)!r}D' for kind in PII_KINDS)})[{span}.kind]"


def _calibrate_thresholds(
    validation_set: DataFrame, model: SpanModel, confidence: float
) -> dict[str, float]:
    """Return, for each PII kind, the score at which an isotonic fit of the validation labels reaches ``confidence``.

    This is the threshold that maximises the sum of (label - confidence) above it. Ties are broken by taking the middle
    threshold, to leave a margin from both classes.
    """
    score_bin = F.least(
        F.floor(F.expr(model.score_sql("span")) * N_STEPS), F.lit(N_STEPS - 1)
    )
    binned = validation_set.select(
        "span.kind", score_bin.alias("step"), "label"
    ).groupBy("kind", "step")
    gains = defaultdict(lambda: [0.0] * (N_STEPS + 1))
    for kind, bin_index, n_positive, n_spans in binned.agg(
        F.sum("label"), F.count("*")
    ).collect():
        gains[PII_KINDS[kind]][bin_index] = n_positive - confidence * n_spans
    thresholds = {}
    for kind, bin_gains in gains.items():
        cumulative_gains = list(accumulate(reversed(bin_gains)))[::-1]
        best_bins = [
            bin_index
            for bin_index, gain in enumerate(cumulative_gains)
            if gain == max(cumulative_gains)
        ]
        thresholds[kind] = best_bins[len(best_bins) // 2] / N_STEPS
    return thresholds


def fit_span_model(
    annotated: DataFrame,
    confidence: float = 0.7,
    max_fit_rows: int = 100_000,
    n_trees: int = 12,
    max_depth: int = 6,
    seed: int = 42,
) -> SpanModel:
    """Train a span classifier on rows (text, spans), where the spans (kind, start, end) label all PII in the text.

    A quarter of the texts is held out to calibrate the thresholds: a span is redacted if held-out spans of its kind and
    score are PII with at least the given ``confidence``. The trees are trained on a hash-based sample of at most
    ``max_fit_rows`` of the remaining candidates. Unless that sample contains both classes, the model adds no spans.
    """
    texts = annotated.select(
        null_to_empty("text").alias("text"),
        "spans",
        F.xxhash64(F.lit(seed), "text").alias("draw"),
    )
    match_condition = f"truth.kind = {_KIND_NAMES_SQL}[span.kind] AND truth.start = span.start AND truth.end = span.end"
    labelled = texts.selectExpr(
        "draw", "spans", f"explode_outer({candidate_spans_sql()}) AS span"
    ).selectExpr(
        "draw",
        "span",
        f"double(coalesce(exists(spans, truth -> {match_condition}), false)) AS label",
    )
    with stored_briefly(
        labelled.filter("span IS NOT NULL"), "span-candidates"
    ) as candidates:
        training_set = (
            candidates.filter("pmod(draw, 4) != 0")
            .orderBy("draw", "span", "label")
            .limit(max_fit_rows)
        )
        if training_set.select("label").distinct().count() < 2:
            return SpanModel([], {})
        features = array_to_vector(F.expr("array(span.features.*)")).alias("features")
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, stepSize=0.5, maxBins=64, seed=seed
        )
        gbt_model = classifier.fit(training_set.select("label", features))
        trees = list(
            zip(
                gbt_model.treeWeights,
                parse_trees(gbt_model.toDebugString, list(FEATURES)),
                strict=True,
            )
        )
        return SpanModel(
            trees,
            _calibrate_thresholds(
                candidates.filter("pmod(draw, 4) = 0"), SpanModel(trees, {}), confidence
            ),
        )


def _all_spans_sql(model: SpanModel) -> str:
    """Build SQL for the spans in ``base`` plus the accepted candidates that are not contained in another span."""
    scored = f"transform({candidate_spans_sql()}, span -> struct(span, {model.score_sql('span')} AS score))"
    accepted = (
        f"filter({scored}, one -> one.score >= {model.threshold_sql('one.span')})"
    )
    # Sort each span after any that contain it. For identical ranges, base spans come first, then higher scores.
    ranked = f"""sort_array(concat(
        transform(base, span -> struct(span.start, -span.end AS reach, -2D AS doubt, span.kind)),
        transform({accepted}, one -> struct(one.span.start, -one.span.end AS reach, -one.score AS doubt, one.span.kind))
    ))"""
    filtered = "filter(ranked, (span, at) -> span.doubt = -2 OR -span.reach > coalesce(get(covered, at - 1), 0))"
    running_max_end = prefix_scan_sql(
        "transform(ranked, span -> -span.reach)", "greatest({own}, {earlier})"
    )
    selected_spans = let_sql(
        "ranked", ranked, let_sql("covered", running_max_end, filtered)
    )
    return f"sort_array(transform({selected_spans}, span -> struct(span.kind, span.start, -span.reach AS end)))"


def _named_spans_sql(spans: str) -> str:
    return f"transform({spans}, span -> struct({_KIND_NAMES_SQL}[span.kind] AS kind, span.start, span.end))"


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``found`` struct column with ``base`` (strict rule matches) and ``spans`` (rule and model matches).

    Spans are (kind, start, end) with end-exclusive code point offsets into ``text``, sorted by kind and start. A strict
    pattern match that fails validation is dropped entirely. Null or empty text has no spans. An existing ``found``
    column is overwritten, and all other columns pass through.
    """
    detections = let_sql(
        "base",
        base_spans_sql(),
        f"struct({_named_spans_sql('base')} AS base, {_named_spans_sql(_all_spans_sql(model))} AS spans)",
    )
    empty_result = "struct(array() AS base, array() AS spans)"
    return docs.withColumn(
        "found",
        F.expr(f"if(text RLIKE r'{PREFILTER_PATTERN}', {detections}, {empty_result})"),
    )


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``. Nulls are preserved.

    Overlapping spans are merged and use the first span's placeholder. All other columns pass through.
    """
    sorted_spans = f"sort_array(transform({_all_spans_sql(model)}, span -> struct(span.start, span.end, span.kind)))"
    previous_end = "coalesce(get(covered, at - 1), 0)"
    segment = f"concat(substr(text, {previous_end} + 1, span.start - {previous_end}), '[', upper({_KIND_NAMES_SQL}[span.kind]), ']')"
    segments = f"transform(cuts, (span, at) -> if(span.start >= {previous_end}, {segment}, ''))"
    rebuilt_text = f"concat(array_join({segments}, ''), substr(text, coalesce(array_max(covered), 0) + 1))"
    running_max_end = prefix_scan_sql("cuts.end", "greatest({own}, {earlier})")
    redacted = let_sql(
        "base",
        base_spans_sql(),
        let_sql(
            "cuts", sorted_spans, let_sql("covered", running_max_end, rebuilt_text)
        ),
    )
    return docs.withColumn(
        "text", F.expr(f"if(text RLIKE r'{PREFILTER_PATTERN}', {redacted}, text)")
    )
