"""Language identification using unigram models over a fixed piece vocabulary, marginalised over all segmentations.

Each language has its own distribution over pieces. The forward algorithm computes a text's likelihood by summing
over all its segmentations; expectation-maximisation learns the probabilities from the same sums.
Texts are lowercased, and pieces never cross word boundaries, so the likelihood factorises over words.

Rows are classified independently, so duplicate rows get the same result and empty input produces empty output.
Other columns pass through, except that output columns replace existing columns with the same names.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode
from sentencepiece import SentencePieceProcessor

from tallybook.llm.frames import (
    RecordBatches,
    map_column,
    cache_per_worker,
    sample_per_class,
    unique_column_name,
    read_tokenizer_file,
)
from tallybook.llm.piece_codec import DEFAULT_MODEL, get_text_piece_ids
from tallybook.llm.words import WordCache, sizes_to_offsets, split_words, segment_sum
from tallybook.scratch import write_table

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
# Words never contain whitespace, so it is safe to use as the unknown-character placeholder and the word separator.
_UNKNOWN, _SEPARATOR = "\t", "\n"
# Interpolation weights for smoothing each language with the cross-language mean and the uniform distribution.
_POOLED, _UNIFORM = 0.02, 0.001
# Neutral pseudo-counts: a small training set or a short text is weak evidence that a text is out of distribution.
_NEUTRAL_PIECES, _NEUTRAL_CHARACTERS = 100, 16


@dataclass(frozen=True)
class LanguageModel:
    pieces: list[str]
    languages: list[str]
    log_probabilities: np.ndarray  # [piece, language]


def train(
    docs: DataFrame,
    max_docs: int = 2000,
    iterations: int = 3,
    model_path: str | None = None,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of at most ``max_docs`` documents per language.

    Rows with a null language or no words are ignored. The piece vocabulary comes from a SentencePiece model.
    """
    spark = docs.sparkSession
    vocabulary = get_text_piece_ids(
        SentencePieceProcessor(
            model_proto=read_tokenizer_file(model_path, DEFAULT_MODEL)
        )
    )
    pieces = [
        _UNKNOWN,
        *(piece for piece in vocabulary if not {_UNKNOWN, _SEPARATOR} & set(piece)),
    ]
    sampled_df = sample_per_class(
        docs.select("doc_id", "lang", "text"), "lang", max_docs
    )
    repartitioned_df = sampled_df.repartition(
        spark.sparkContext.defaultParallelism, "doc_id"
    ).drop("doc_id")
    words_df = map_column(
        repartitioned_df,
        "text",
        lambda texts: [_split_lowercase_words(texts)],
        "words array<string>",
    )
    counts_df = (
        words_df.select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    counts_df = write_table(
        counts_df.repartition(spark.sparkContext.defaultParallelism, "word")
    )
    languages = sorted(
        row.lang for row in counts_df.select("lang").distinct().collect()
    )

    finder = cache_per_worker(spark, PieceMatcher, pieces)
    log_probabilities = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    for _ in range(iterations if languages else 0):
        e_step = partial(
            _compute_expected_counts,
            finder,
            languages,
            spark.sparkContext.broadcast(log_probabilities),
        )
        cell_totals = (
            counts_df.mapInArrow(e_step, "cell bigint, uses double")
            .groupBy("cell")
            .sum("uses")
            .toArrow()
        )
        expected_counts = np.zeros_like(log_probabilities)
        expected_counts.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
        probabilities = expected_counts / expected_counts.sum(axis=0)
        smoothed = (1 - _POOLED) * probabilities + _POOLED * probabilities.mean(
            axis=1, keepdims=True
        )
        uniform_weight = max(
            _UNIFORM, _NEUTRAL_PIECES / (_NEUTRAL_PIECES + expected_counts.sum())
        )
        log_probabilities = np.log(
            (1 - uniform_weight) * smoothed + uniform_weight / len(pieces)
        )
    return LanguageModel(pieces, languages, log_probabilities)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``lang_pred`` and ``score``, its posterior probability under a uniform language prior.

    The score only compares the trained languages, so it may be high for a text in none of them. ``familiarity``
    detects such texts: it is the per-character log10 likelihood ratio between ``lang_pred`` and a baseline in which
    all pieces are equally likely. It is about -1 for unseen scripts and for noise.

    Texts are never truncated, and ties are broken by language name. Null texts, texts with no letters, and all texts
    under a model with no languages are labelled ``und``, with ``score`` and ``familiarity`` set to 0.
    """
    return map_column(
        docs,
        "text",
        _build_predictor(docs, model),
        "lang_pred string, score double, familiarity double",
    )


def filter_by_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_familiarity: float = -0.5,
) -> DataFrame:
    """Keep rows whose ``identify_language`` results meet ``min_score`` and ``min_familiarity``, with all columns.

    A model with no languages has no basis for rejecting a text, so every row containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    predict = _build_predictor(docs, model)
    filter_col = unique_column_name(docs, "identified")

    def meets_thresholds(texts: pa.Array) -> list[np.ndarray]:
        _, score, familiarity = predict(texts)
        return [(score >= min_score) & (familiarity >= min_familiarity)]

    return (
        map_column(docs, "text", meets_thresholds, f"{filter_col} boolean", keep=True)
        .filter(filter_col)
        .drop(filter_col)
    )


class PieceMatcher:
    """Aho-Corasick matcher that finds every occurrence of every piece in a text."""

    def __init__(self, pieces: list[str]):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(pieces):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._sizes = np.array([len(piece) for piece in pieces])
        self._known = np.zeros(0x110000, bool)
        self._known[
            [ord(piece) for piece in [*pieces, _SEPARATOR] if len(piece) == 1]
        ] = True

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and piece id of each match, ordered by end offset."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        text = (
            np.where(self._known[code_points], code_points, ord(_UNKNOWN))
            .tobytes()
            .decode("utf-32-le")
        )
        last_idx, piece_ids = (
            np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        return last_idx + 1 - self._sizes[piece_ids], last_idx + 1, piece_ids


class SegmentationLattice:
    """Lattice of all segmentations of a batch of space-prefixed words. Nodes are character boundaries; edges are pieces.

    Edges are sorted by their end offset within the word, so each step of a pass is vectorised across all words.
    """

    def __init__(self, finder: PieceMatcher, words: pa.Array):
        sizes = pc.utf8_length(words).to_numpy() + 2
        offsets = sizes_to_offsets(sizes)
        self._first = offsets[:-1]
        self._last = offsets[1:] - 1
        self._nodes = offsets[-1]
        joined = "".join(
            f" {word}{_SEPARATOR}" for word in words.to_numpy(zero_copy_only=False)
        )
        starts, ends, piece_ids = finder.find(joined)
        word_idx = np.repeat(np.arange(len(words)), sizes)[ends]
        depth = (ends - self._first[word_idx]).astype(
            np.min_scalar_type(sizes.max(initial=0))
        )
        order = np.argsort(depth, kind="stable")
        self._start = starts[order]
        self._end = ends[order]
        self.piece = piece_ids[order]
        self.word = word_idx[order]
        self._opens_node = np.diff(self._end, prepend=-1) != 0
        self._steps = [
            slice(*step) for step in pairwise(sizes_to_offsets(np.bincount(depth)[1:]))
        ]

    def forward(self, edge_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-likelihood and each node's forward log probability, summed over all paths."""
        log_alpha = np.zeros((self._nodes, *edge_scores.shape[1:]))
        for step in self._steps:
            group_starts = self._opens_node[step].nonzero()[0]
            path_scores = log_alpha.take(self._start[step], axis=0) + edge_scores[step]
            log_alpha[self._end[step][group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
        return log_alpha[self._last], log_alpha

    def expected_uses(
        self, edge_scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each edge's expected count: its posterior probability multiplied by its word's count."""
        _, log_alpha = self.forward(edge_scores)
        edge_counts = np.exp(
            log_alpha[self._start] + edge_scores - log_alpha[self._end]
        )
        node_counts = np.zeros(self._nodes)
        node_counts[self._last] = word_counts
        for step in reversed(self._steps):
            edge_counts[step] *= node_counts[self._end[step]]
            node_counts[self._start[step]] += edge_counts[step]
        return edge_counts


def _split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    return split_words(pc.utf8_lower(texts))


def _compute_expected_counts(
    finder: Callable[[], PieceMatcher],
    languages: list[str],
    log_probabilities: Broadcast,
    batches: RecordBatches,
) -> RecordBatches:
    """Run the E-step on one partition, yielding expected counts keyed by flattened ``[piece, language]`` index."""
    scores = log_probabilities.value.ravel()
    expected_counts = np.zeros_like(scores)
    for batch in batches:
        lattice = SegmentationLattice(finder(), batch["word"])
        language_idx = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        cell_idx = lattice.piece * len(languages) + language_idx[lattice.word]
        np.add.at(
            expected_counts,
            cell_idx,
            lattice.expected_uses(scores[cell_idx], batch["count"].to_numpy()),
        )
    yield pa.record_batch(
        {
            "cell": np.flatnonzero(expected_counts),
            "uses": expected_counts[expected_counts != 0],
        }
    )


def _build_word_scorer(pieces: list[str], log_probabilities: np.ndarray) -> WordCache:
    finder = PieceMatcher(pieces)

    def score_words(words: pa.Array) -> pa.Array:
        lattice = SegmentationLattice(finder, words)
        word_scores, _ = lattice.forward(log_probabilities.take(lattice.piece, axis=0))
        return pa.FixedSizeListArray.from_arrays(
            word_scores.ravel().astype(np.float32), word_scores.shape[1]
        )

    return WordCache(score_words)


def _build_predictor(
    docs: DataFrame, model: LanguageModel
) -> Callable[[pa.Array], tuple[pa.Array, np.ndarray, np.ndarray]]:
    uniform_baseline = np.full(len(model.pieces), -np.log(len(model.pieces)))
    log_probabilities = np.column_stack([model.log_probabilities, uniform_baseline])
    get_scorer = cache_per_worker(
        docs.sparkSession, _build_word_scorer, model.pieces, log_probabilities
    )
    languages = model.languages

    def predict(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        if not languages:
            return (
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        words = _split_lowercase_words(texts)
        word_scores = (
            get_scorer()(words.values)
            .flatten()
            .to_numpy()
            .reshape(-1, len(languages) + 1)
        )
        text_scores, baseline_scores = np.hsplit(
            segment_sum(words.offsets.to_numpy(), word_scores), [len(languages)]
        )
        max_scores = text_scores.max(axis=1, keepdims=True)
        posterior = 1 / np.exp(text_scores - max_scores).sum(axis=1)
        smoothed_lengths = (
            pc.utf8_length(texts).fill_null(0).to_numpy() + _NEUTRAL_CHARACTERS
        )
        familiarity = (
            (max_scores - baseline_scores)[:, 0] / np.log(10) / smoothed_lengths
        )
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predictions = pa.array(languages).take(text_scores.argmax(axis=1))
        return (
            pc.if_else(has_letter, predictions, UNDETERMINED),
            posterior * has_letter,
            np.where(has_letter, familiarity, 0.0),
        )

    return predict
