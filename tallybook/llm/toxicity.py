"""Toxicity scoring by positive-unlabelled (PU) learning, which needs no texts labelled as non-toxic.

Training minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). The features are the lowercased words and word prefixes that are overrepresented in confirmed
toxic texts.

Rows are scored independently, so duplicate rows get the same score and empty input produces empty output. Other
columns pass through, and an existing ``score`` column is overwritten.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, log, when

from tallybook.llm.frames import map_column, cache_per_worker, sample_per_class
from tallybook.llm.words import (
    WordCache,
    to_list_array,
    concat_by_text,
    sizes_to_offsets,
    split_words,
    segment_sum,
    drop_empty_words,
)
from tallybook.scratch import write_table

_STEM_LENGTH = 5
# Minimum likelihood-ratio statistic for a term to be selected as a feature.
_MIN_EVIDENCE = 14.0
_STEPS = 300
_LEARNING_RATE = 0.15
_SHRINKAGE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray
    bias: float


def train(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_examples: int = 20_000,
    max_terms: int = 2048,
) -> ToxicityModel:
    """Train on at most ``max_examples`` texts from each input. ``prior`` is the overall fraction of toxic texts.

    Up to ``max_terms`` features are selected in Spark, and only their per-example counts are collected to the driver.
    Duplicate texts count once, and null is treated as empty. If either input is empty, the model scores every text
    as the prior.
    """
    positive_df = toxic_df.select("doc_id", "text", lit(True).alias("confirmed"))
    combined_df = positive_df.union(unlabelled_df.select("doc_id", "text", lit(False)))
    sample_df = sample_per_class(combined_df, "confirmed", max_examples)
    repartitioned_df = sample_df.repartition(
        toxic_df.sparkSession.sparkContext.defaultParallelism, "text"
    )
    examples_df = write_table(repartitioned_df.select("text", "confirmed").distinct())
    class_counts = dict(examples_df.groupBy("confirmed").count().collect())
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    terms = (
        _select_discriminative_terms(examples_df, class_counts, prior, max_terms)
        if len(class_counts) == 2
        else []
    )
    if not terms:
        return ToxicityModel([], np.zeros(0), float(np.log(prior / (1 - prior))))

    get_matcher = cache_per_worker(toxic_df.sparkSession, _build_term_matcher, terms)
    schema = "term array<int>, value array<float>"
    features = map_column(
        examples_df,
        "text",
        lambda texts: _extract_features(get_matcher(), texts),
        schema,
    ).toArrow()
    term_ids = features["term"].combine_chunks()
    values = features["value"].combine_chunks()
    coo_entries = (
        term_ids.value_parent_indices().to_numpy(),
        term_ids.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    weights = fit_positive_unlabelled(
        *coo_entries, len(terms), features["confirmed"].to_numpy(), prior
    )
    return ToxicityModel(terms, weights[:-1], float(weights[-1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` with a toxicity ``score`` from 0 to 1 that depends only on the row's full text.

    Null and empty texts score the same as any text with no learned terms. Non-toxic words never lower a score.
    """
    get_matcher = cache_per_worker(docs.sparkSession, _build_term_matcher, model.terms)
    weights, bias = model.weights, model.bias

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        term_ids, feature_values = _extract_features(get_matcher(), texts)
        contributions = (
            weights[term_ids.values.to_numpy()] * feature_values.values.to_numpy()
        )
        return [
            _sigmoid(bias + segment_sum(term_ids.offsets.to_numpy(), contributions))
        ]

    return map_column(docs, "text", score_batch, "score double")


def fit_positive_unlabelled(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    values: np.ndarray,
    num_features: int,
    is_positive: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Fit a sparse (COO) matrix with Adam on the sigmoid loss. Return non-negative weights followed by the bias.

    The negative-class risk is estimated as the loss on unlabelled rows minus ``prior`` times the same loss on positive
    rows. A true risk cannot be below zero, so when the estimate is, the step ascends it instead to undo overfitting.
    """
    positive_coefs = prior * is_positive / is_positive.sum()
    negative_coefs = ~is_positive / (~is_positive).sum() - positive_coefs
    weights = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        scores = _sigmoid(
            weights[-1]
            + np.bincount(row_idx, weights[col_idx] * values, len(is_positive))
        )
        score_grad = (
            negative_coefs - positive_coefs
            if negative_coefs @ scores >= 0
            else -negative_coefs
        )
        logit_grad = score_grad * scores * (1 - scores)
        l2_grad = _SHRINKAGE * positive_coefs.max() * weights[:-1]
        gradient = np.append(
            np.bincount(col_idx, logit_grad[row_idx] * values, num_features) + l2_grad,
            logit_grad.sum(),
        )

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        step_size = _LEARNING_RATE * (1 - step / _STEPS) / (1 - 0.9**step)
        weights -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_terms(words: pa.Array) -> pa.ListArray:
    """Split each word into lowercase alphanumeric tokens, each followed by its stem (a prefix plus a hyphen)."""
    tokens = drop_empty_words(
        pc.split_pattern_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}\p{N}]+")
    )
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(tokens.values, 0, _STEM_LENGTH), "", "-"
    )
    interleaved_idx = np.arange(2 * len(stems)).reshape(2, -1).T.ravel()
    return to_list_array(
        2 * tokens.offsets.to_numpy(),
        pa.concat_arrays([tokens.values, stems]).take(interleaved_idx),
    )


def _select_discriminative_terms(
    examples_df: DataFrame, class_counts: dict[bool, int], prior: float, max_terms: int
) -> list[str]:
    """Select terms that are much more frequent in toxic than in unlabelled texts, ranked by likelihood ratio.

    A term's weight per text is capped at two, so that no single text can make it a feature.
    """
    get_tokenizer = cache_per_worker(
        examples_df.sparkSession, lambda: WordCache(_extract_terms)
    )

    def compute_term_weights(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        terms = concat_by_text(words, get_tokenizer()(words.values))
        encoded = terms.values.dictionary_encode()
        offsets, codes, counts = _value_counts_per_list(
            to_list_array(terms.offsets, encoded.indices)
        )
        fields = [encoded.dictionary.take(codes), np.minimum(np.log2(1 + counts), 2)]
        return [
            to_list_array(
                offsets, pa.StructArray.from_arrays(fields, ["term", "weight"])
            )
        ]

    def log_likelihood(freq: Column, num_texts: int) -> Column:
        return when(freq > 0, freq * log(freq / num_texts)).otherwise(0.0)

    weighted_df = map_column(
        examples_df,
        "text",
        compute_term_weights,
        "terms array<struct<term:string,weight:double>>",
    )
    term_freqs_df = (
        weighted_df.select("confirmed", inline("terms"))
        .groupBy("term")
        .agg(
            F.sum(when(col("confirmed"), col("weight"))).alias("toxic"),
            F.sum("weight").alias("all"),
        )
    )
    toxic_freq = col("toxic")
    unlabelled_freq = col("all") - col("toxic")
    llr = 2 * (
        log_likelihood(toxic_freq, class_counts[True])
        + log_likelihood(unlabelled_freq, class_counts[False])
        - log_likelihood(toxic_freq + unlabelled_freq, sum(class_counts.values()))
    )
    # Large samples make even small differences significant, so also require a minimum lift.
    # A term that occurs only in toxic texts has a lift of 1 / prior.
    min_lift = min(2.0, prior**-0.5)
    candidates_df = term_freqs_df.filter(
        (
            toxic_freq / class_counts[True]
            > min_lift * unlabelled_freq / class_counts[False]
        )
        & (llr >= _MIN_EVIDENCE)
    )
    return [
        row.term
        for row in candidates_df.orderBy(F.round(llr, 6).desc(), "term")
        .limit(max_terms)
        .collect()
    ]


def _build_term_matcher(terms: list[str]) -> WordCache:
    """Build a cached lookup from each word to the vocabulary indices of the terms it contains."""
    vocabulary = pa.array(terms, pa.string())

    def match_terms(words: pa.Array) -> pa.Array:
        word_terms = _extract_terms(words)
        term_ids = pc.index_in(word_terms.values, vocabulary)
        match_offsets = sizes_to_offsets(
            term_ids.is_valid().to_numpy(zero_copy_only=False)
        )
        return to_list_array(
            match_offsets[word_terms.offsets.to_numpy()], term_ids.drop_null()
        )

    return WordCache(match_terms)


def _value_counts_per_list(
    lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets, values and counts of the distinct integers in each list."""
    packed_keys, counts = np.unique(
        lists.value_parent_indices().to_numpy() << 32 | lists.values, return_counts=True
    )
    return (
        np.searchsorted(packed_keys >> 32, np.arange(len(lists) + 1)),
        packed_keys.astype(np.int32),
        counts,
    )


def _extract_features(
    matcher: WordCache, texts: pa.Array
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's term ids and their log-scaled counts."""
    words = split_words(texts)
    offsets, term_ids, counts = _value_counts_per_list(
        concat_by_text(words, matcher(words.values))
    )
    return to_list_array(offsets, term_ids), to_list_array(
        offsets, np.log2(1 + counts, dtype=np.float32)
    )
