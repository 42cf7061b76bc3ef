"""PII detection by weak supervision (Ratner et al., "Data Programming", 2016), using only Spark SQL functions.

Labeling functions (labelers) vote on candidate spans. Expectation-maximization estimates each labeler's reliability
from vote agreement across the corpus, and the resulting soft labels train a logistic regression span classifier.
Spark aggregates candidates by feature vector, so fitting only sees the few distinct vectors and their counts.

Inference is a projection with no shuffle. Text is never truncated, duplicate rows get identical results, extra columns
may have any name, and empty input produces empty output. Candidates with tied votes are not flagged.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    explode_outer,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from tallybook.functions.basics import let
from tallybook.llm.frames import text_or_empty
from tallybook.llm.pii_labelers import (
    RECOGNIZERS,
    KINDS,
    LABELERS,
    PatternRecognizer,
    is_definite_pii,
)

_CONTEXT_WINDOW_CHARS = 40
_LONG_SPAN_THRESHOLD = 20
# The prior assumes each labeler is 80% accurate, with _PRIOR_VOTES as its pseudo-count.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
_RELIABILITY_RANGE = (0.6, 0.98)
_EM_STEPS, _NEWTON_STEPS = 100, 25


@dataclass(frozen=True)
class SpanClassifier:
    reliabilities: dict[str, float]
    weights: list[float]


def train(docs: DataFrame) -> SpanClassifier:
    """Train a classifier on all candidate spans, falling back to majority vote if there are none."""
    candidates = docs.select(
        explode_outer(_find_candidates(text_or_empty())["features"]).alias("features")
    )
    vector_counts = sorted(
        tuple(row)
        for row in candidates.groupBy("features").count().collect()
        if row.features
    )
    features = np.array([vector for vector, _ in vector_counts], float).reshape(
        -1, len(LABELERS) + len(KINDS) + 1
    )
    counts = np.array([count for _, count in vector_counts], float)
    reliabilities, soft_labels = estimate_reliabilities(
        features[:, : len(LABELERS)], counts
    )
    prior_weights = np.append(_logit(reliabilities), np.zeros(len(KINDS) + 1))
    weights = _fit_logistic(features, counts, soft_labels, prior_weights)
    return SpanClassifier(dict(zip(LABELERS, reliabilities.tolist())), weights.tolist())


def find_spans(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add or replace ``spans``, an array of ``(kind, start, end, base)`` structs sorted by kind, then start.

    Offsets are zero-based, end-exclusive and measured in code points. Base spans (valid matches of base patterns) are
    always included. Other spans are included if the classifier accepts them and no other span contains them. Null or
    empty text has no spans.
    """
    spans = _find_accepted_spans(text_or_empty(), classifier)
    sorted_by_kind = sort_array(
        transform(spans, lambda span: struct(_kind_index(span), span.alias("span")))
    )
    return docs.withColumn("spans", sorted_by_kind["span"])


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    All rows and other columns are preserved. Null text and text without spans are unchanged.
    """

    def redact_text(spans: Column) -> Column:
        return when(size(spans) > 0, _mask(col("text"), spans)).otherwise(col("text"))

    return docs.withColumn(
        "text", let(_find_accepted_spans(text_or_empty(), classifier), redact_text)
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Use EM to estimate each labeler's accuracy when it votes and the PII probability of each vote pattern.

    Assumes that labelers make independent errors and are better than chance, and that class priors are equal.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        pii_probs = _sigmoid(votes @ _logit(reliabilities))
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        smoothed_accuracy = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities = smoothed_accuracy.clip(*_RELIABILITY_RANGE)
    return reliabilities, _sigmoid(votes @ _logit(reliabilities))


def _fit_logistic(
    features: np.ndarray,
    counts: np.ndarray,
    soft_labels: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression to soft labels using Newton's method.

    Weights are L2-regularized toward ``prior_weights``, so unseen features keep their prior weight.
    """
    weights = prior_weights
    for _ in range(_NEWTON_STEPS):
        predictions = _sigmoid(features @ weights)
        gradient = (
            (counts * (predictions - soft_labels)) @ features + weights - prior_weights
        )
        hessian = (
            features.T * counts * predictions * (1 - predictions)
        ) @ features + np.eye(len(prior_weights))
        weights = weights - np.linalg.solve(hessian, gradient)
    return weights.round(6)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers.

    Doubling the stride takes O(n log n) steps, whereas appending one element at a time would take O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    strides = lit([1 << power for power in range(31)])
    return let(
        values,
        lambda initial: aggregate(
            F.filter(strides, lambda stride: stride < size(initial)), initial, scan_step
        ),
    )


def _kind_index(span: Column) -> Column:
    return array_position(lit(list(KINDS)), span["kind"])


def _find_matches(text: Column, recognizer: PatternRecognizer) -> Column:
    """Return the recognizer's leftmost non-overlapping matches, deriving offsets from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        end_offsets = _prefix_scan(
            transform(matches, lambda match, i: length(gaps[i]) + length(match)), add
        )
        return transform(
            end_offsets,
            lambda end, i: struct(
                lit(recognizer.kind).alias("kind"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                lit(recognizer.base).alias("base"),
                matches[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_WINDOW_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_WINDOW_CHARS)).alias("after"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, recognizer.pattern))
        return let(gaps, lambda gaps: build_spans(matches, gaps))

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def _find_candidates(text: Column) -> Column:
    """Return the matches of all recognizers as ``(kind, start, end, base, features)`` structs."""

    def featurize(span: Column) -> Column:
        indicators = [
            *(span["kind"] == kind for kind in KINDS),
            span["end"] - span["start"] >= _LONG_SPAN_THRESHOLD,
        ]
        features = array(
            *(labeler(span) for labeler in LABELERS.values()),
            *(flag.cast("int") for flag in indicators)
        )
        span_fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        return struct(
            *span_fields,
            (span["base"] & is_definite_pii(span)).alias("base"),
            features.alias("features")
        )

    match_arrays = [
        when(
            text.rlike(hint),
            concat(*(_find_matches(text, recognizer) for recognizer in recognizers)),
        ).otherwise(array())
        for hint, recognizers in groupby(
            RECOGNIZERS, lambda recognizer: recognizer.hint
        )
    ]
    return transform(concat(*match_arrays), featurize)


def _find_accepted_spans(text: Column, classifier: SpanClassifier) -> Column:
    """Return the accepted ``(kind, start, end, base)`` spans, sorted by start offset."""

    def is_accepted(span: Column) -> Column:
        terms = zip_with(
            span["features"],
            lit(classifier.weights),
            lambda feature, weight: feature * weight,
        )
        return span["base"] | (
            aggregate(terms, lit(0.0), lambda acc, term: acc + term) > 1e-3
        )

    def add_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["base"],
            span.dropFields("features").alias("span"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: span["base"]
                | (i == 0)
                | (span["end"] > get(max_ends, i - 1)),
            )

        return let(_prefix_scan(spans["end"], greatest), filter_by_max_end)

    return let(
        sort_array(
            transform(F.filter(_find_candidates(text), is_accepted), add_sort_key)
        )["span"],
        drop_nested_spans,
    )


def _mask(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with placeholders.

    Slices a character array because each substring call would rescan the text from the beginning.
    """

    def build_masked_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    max_ends = _prefix_scan(spans["end"], greatest)
    return let(
        split(text, ""),
        lambda chars: let(
            max_ends, lambda max_ends: build_masked_text(chars, max_ends)
        ),
    )
