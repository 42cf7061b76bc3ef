"""Vietnamese text functions: tone-mark placement, accent folding and collation.

Spark has no Unicode normalization, so the functions that need it are Arrow UDFs. Search terms are highly
repetitive, so each Arrow batch is dictionary-encoded and only its distinct values are processed in Python.
"""

import re
import string
from collections.abc import Callable
from functools import partial
from itertools import groupby
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_replace, translate
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, DataType, StringType

from tallybook.functions.basics import ColumnOrName

# The tone marks in dictionary order: grave, hook above, tilde, acute, dot below.
TONE_MARKS = "\u0300\u0309\u0303\u0301\u0323"
# Combining marks that turn a base letter into a different vowel: circumflex, breve, horn.
VOWEL_MODIFIERS = "\u0302\u0306\u031b"
# The alphabet (including the loan letters f, j, w and z) and the vowels that can carry a tone mark.
LETTERS = "aăâbcdđeêfghijklmnoôơpqrstuưvwxyz"
VOWELS = "aăâeêioôơuưy"

# The tone mark goes on the last letter of a vowel cluster, or on the second-to-last for clusters with these
# endings. The u in qu and the i in gi are part of the consonant. Pattern order matters.
_EARLY_TONE_ENDINGS = (
    f"[{VOWEL_MODIFIERS}].",
    "[ae][iouy]",
    "[oy][iuy]",
    "(?<!q)u[aeiou]",
    "(?<!g)i[aeiouy]",
)
# The old style applies the same rule to these endings, but only at the end of a word: hòa vs. hoàng.
_OLD_STYLE_WORD_ENDINGS = "(?<!q)[ou][aeoy]"

_ACCENT_PATTERN = re.compile("[\u0300-\u036f]")
_WHITESPACE_PATTERN = re.compile(r"\s+", re.ASCII)


def _compile_tone_swap_patterns(new_style: bool) -> list[re.Pattern]:
    """Compile patterns with two capture groups to swap, one of which is a tone mark."""
    tone = f"([{TONE_MARKS}])"
    swaps = [f"{tone}([aeiouy{VOWEL_MODIFIERS}]+)"]
    swaps += [f"(.)(?<={ending}){tone}" for ending in _EARLY_TONE_ENDINGS]
    if not new_style:
        swaps.append(rf"(.)(?<={_OLD_STYLE_WORD_ENDINGS}){tone}(?!\w)")
    return [re.compile(pattern, re.IGNORECASE) for pattern in swaps]


def _reposition_tone_marks(swaps: list[re.Pattern], form: str, text: str) -> str:
    if text.isascii():
        return text
    nfd_text = normalize("NFD", text)
    for pattern in swaps:
        nfd_text = pattern.sub(r"\2\1", nfd_text)
    return normalize(form, nfd_text)


def _normalize_string(text: str) -> str:
    return _WHITESPACE_PATTERN.sub(" ", normalize("NFC", text.lower())).strip(" ")


def _fold(text: str) -> str:
    return _normalize_string(
        _ACCENT_PATTERN.sub("", normalize("NFD", text.lower())).replace("đ", "d")
    )


def _has_accents(text: str) -> bool:
    nfd_text = normalize("NFD", text.lower())
    return "đ" in nfd_text or _ACCENT_PATTERN.search(nfd_text) is not None


def _apply_to_distinct_texts(
    func: Callable, text: ColumnOrName, return_type: DataType = StringType()
) -> Column:
    arrow_type = to_arrow_type(return_type)

    def convert_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        return pa.array(map(func, encoded.dictionary.to_pylist()), arrow_type).take(
            encoded.indices
        )

    return arrow_udf(convert_texts, return_type)(text)


def canonical_tones(
    text: ColumnOrName, *, new_style: bool = False, decomposed: bool = False
) -> Column:
    """Normalize tone-mark placement so that spelling variants compare equal.

    The old style gives ``hòa`` and ``thúy``, the new style ``hoà`` and ``thuý``. The result is NFC, or NFD
    if ``decomposed``. Case, whitespace, null and ``''`` are preserved. The rules are designed for Vietnamese and
    will also move accents in text from other languages.
    """
    return _apply_to_distinct_texts(
        partial(
            _reposition_tone_marks,
            _compile_tone_swap_patterns(new_style),
            "NFD" if decomposed else "NFC",
        ),
        text,
    )


def composed(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC."""
    return _apply_to_distinct_texts(partial(normalize, "NFC"), text)


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase, NFC-normalize and trim text, collapsing each run of ASCII whitespace to a single space."""
    return _apply_to_distinct_texts(_normalize_string, text)


def folded(text: ColumnOrName) -> Column:
    """Strip accents and normalize as in ``normalize_text``: ``Bún  Đậu`` becomes ``bun dau``."""
    return _apply_to_distinct_texts(_fold, text)


def has_accents(text: ColumnOrName) -> Column:
    """Check whether text has a diacritic that accent folding would remove, including the stroke of ``đ``."""
    return _apply_to_distinct_texts(_has_accents, text, BooleanType())


def _build_collation_alphabet() -> str:
    lowercase = "".join(
        normalize("NFC", letter + tone)
        for letter in LETTERS
        for tone in ["", *(TONE_MARKS if letter in VOWELS else "")]
    )
    return string.punctuation + string.digits + lowercase.upper() + lowercase


def _to_char_class_ranges(characters: str) -> str:
    """Build a regex character class body from code point ranges, since Java tests single characters one by one."""
    indexed_codes = enumerate(sorted(map(ord, characters)))
    runs = (
        [code for _, code in run]
        for _, run in groupby(indexed_codes, lambda pair: pair[1] - pair[0])
    )
    return "".join(f"\\u{run[0]:04x}-\\u{run[-1]:04x}" for run in runs)


def collation_key(text: ColumnOrName) -> Column:
    """Return a sort key for NFC text whose binary order matches Vietnamese alphabetical order.

    The order is ASCII punctuation, digits, uppercase, lowercase, then all other characters by code point. Characters
    in the collation alphabet are replaced by their rank; the rest are prefixed with a marker that sorts after all ranks.
    """
    alphabet = _build_collation_alphabet()
    ranks = "".join(chr(rank) for rank in range(1, len(alphabet) + 1))
    marked = regexp_replace(text, f"[^{_to_char_class_ranges(alphabet)}]", "\u00ff$0")
    return translate(marked, alphabet, ranks)
