"""SentencePiece encoder and decoder. Encoding uses a single Viterbi pass over Aho-Corasick matches.

The automaton scans each word once. At each position, its output links yield every piece ending there, and each match
relaxes that position's best score. For unigram models this is the standard search. BPE scores are merge priorities,
so a transition is allowed only between pieces that BPE merging would leave adjacent. Exactly one path satisfies this
constraint (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), and it is the BPE tokenization.

Models must use byte fallback, apply no text normalization, and contain no pieces that cross word boundaries.
"""

from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from tallybook.llm.frames import map_column, cache_per_worker, read_tokenizer_file
from tallybook.llm.words import (
    WordCache,
    pack_binary,
    to_list_array,
    iter_chunks,
    unpack_binary,
    concat_by_text,
    split_before_spaces,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 17


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add or replace ``ids_col`` with the piece ids of ``text_col``, matching the SentencePiece library's output.

    Rows are encoded independently and without truncation. Empty text yields an empty array; null text yields null.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, PieceCodec, read_tokenizer_file(model_path, DEFAULT_MODEL)
    )

    @arrow_udf("array<int>")
    def encode_pieces(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                get_codec().encode(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            ]
        )

    return docs.withColumn(ids_col, encode_pieces(text_col))


def decode(
    df: DataFrame,
    model_path: str | None = None,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``text_col`` with the text decoded from ``ids_col``. A null array decodes to null.

    This is the inverse of ``encode``, except that SentencePiece treats U+2581 as a space. Control, null and
    out-of-vocabulary ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_codec = cache_per_worker(
        df.sparkSession, PieceCodec, read_tokenizer_file(model_path, DEFAULT_MODEL)
    )

    @arrow_udf("binary")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(id_lists)

    return df.withColumn(
        text_col, make_valid_utf8(decode_pieces(ids_col).cast("string"))
    )


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Replace ``text`` with ``ids`` and a ``round_trip`` flag that is true if they decode to the original text.

    Null text is treated as empty.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, PieceCodec, read_tokenizer_file(model_path, DEFAULT_MODEL)
    )

    def encode_and_verify_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        texts = texts.fill_null("")
        ids = get_codec().encode(texts)
        return ids, pc.equal(get_codec().decode(ids), texts.cast(pa.binary()))

    return map_column(
        docs, "text", encode_and_verify_batch, "ids array<int>, round_trip boolean"
    )


def get_text_piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    """Map each non-special piece to its id, replacing space markers with plain spaces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    return {
        model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
        for piece_id in ids
    }


class PieceCodec:
    """Encodes and decodes Arrow columns. The SentencePiece library is used only to load the model."""

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        self._ids = get_text_piece_ids(model)
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        preserves_text = model.normalize("Ａ  b\t") == " Ａ  b\t".replace(
            " ", _SPACE_MARKER
        )
        if (
            not preserves_text
            or model.unk_id() in self._byte_ids
            or any(" " in piece.lstrip(" ") for piece in self._ids)
        ):
            raise ValueError(
                "The model must have byte fallback, no normalisation and no pieces across words."
            )

        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(piece, (piece, len(piece), score))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in self._ids if len(piece) == 1}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        is_bpe = all(score.is_integer() for score in self._scores.values())
        self._may_follow = (
            lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
            if is_bpe
            else lambda left, right: True
        )
        self._memo = WordCache(self._encode_words)

        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in self._ids.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(model) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = split_before_spaces(_with_leading_space(texts))
        ids = concat_by_text(words, self._memo(words.values))
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.values.fill_null(-1).to_numpy()
        sentinel_id = len(self._spellings) - 1
        byte_offsets, data = unpack_binary(
            self._spellings.take(
                np.where((0 <= ids) & (ids < sentinel_id), ids, sentinel_id)
            ),
            "u1",
        )
        decoded = pack_binary(byte_offsets[id_lists.offsets.to_numpy()], data)
        texts = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )
        return pc.if_else(id_lists.is_valid(), texts, None)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [self._viterbi(word) for word in words.to_numpy(zero_copy_only=False)],
            pa.list_(pa.int32()),
        )

    def _viterbi(self, word: str) -> list[int]:
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            unknown_positions = (
                i for i, char in enumerate(word) if char not in self._alphabet
            )
            unknown_matches = [
                (i, (word[i], 1, self._unknown_score)) for i in unknown_positions
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        # Both lists are indexed by the position of a path's last character; the extra entry at -1 is the empty path.
        best_scores = [-inf] * len(word) + [0.0]
        last_pieces = [""] * (len(word) + 1)
        is_valid_pair = self._may_follow
        for end, (piece, length, score) in matches:
            score += best_scores[end - length]
            if score > best_scores[end] and is_valid_pair(
                last_pieces[end - length], piece
            ):
                best_scores[end], last_pieces[end] = score, piece

        ids, end = [], len(word) - 1
        while piece := last_pieces[end]:
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += [self._byte_ids[byte] for byte in reversed(piece.encode())]
            end -= len(piece)
        return ids[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to ``left + right`` in priority order reproduces the same pieces."""
        symbols = list(left + right)
        while scores := [
            self._scores.get(first + second, -inf)
            for first, second in zip(symbols, symbols[1:])
        ]:
            if (best_score := max(scores)) == -inf:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])


def _with_leading_space(texts: pa.Array) -> pa.Array:
    normalized = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARKER, " ")
    return pc.if_else(
        pc.equal(normalized, ""), "", pc.binary_replace_slice(normalized, 0, 0, " ")
    )
