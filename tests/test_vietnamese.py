import itertools
import random
from functools import partial
from unicodedata import normalize

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.functions.vietnamese import (
    VOWEL_MODIFIERS,
    TONE_MARKS,
    canonical_tones,
    folded,
    has_accents,
)
from tallybook.plans.vocabulary import build_sorted_vocabulary, tones_decomposed
from tallybook.sources.tables import read_table
from tests.support import evaluate_column_function, make_df, with_record_defaults, rows

# (input, expected old-style spelling, expected new-style spelling)
SPELLINGS = [
    ("hoà", "hòa", "hoà"),
    ("hòa", "hòa", "hoà"),
    ("HOÀ", "HÒA", "HOÀ"),
    ("thúy", "thúy", "thuý"),
    ("hoà_ hoà2 hoàđ hoà-", "hoà_ hoà2 hoàđ hòa-", "hoà_ hoà2 hoàđ hoà-"),
    ("hòang", "hoàng", "hoàng"),
    ("nứơc", "nước", "nước"),
    ("việt", "việt", "việt"),
    ("sưã", "sữa", "sữa"),
    ("chaó", "cháo", "cháo"),
    ("goỉ", "gỏi", "gỏi"),
    ("muà", "mùa", "mùa"),
    ("miá", "mía", "mía"),
    ("qúa", "quá", "quá"),
    ("gìa", "già", "già"),
    ("canción", "cancíon", "cancíon"),
    *((text, text, text) for text in ["pizza", " Phở\tBÒ\n", "김밥 🍜", ""]),
]


def _reference_tone_placement(text: str, new_style: bool) -> str:
    """Apply the tone placement rules character by character, as a regex-free reference implementation."""
    chars = list(normalize("NFD", text))
    pos = 0
    while pos < len(chars):
        while (
            chars[pos] in TONE_MARKS
            and pos + 1 < len(chars)
            and chars[pos + 1].lower() in "aeiouy" + VOWEL_MODIFIERS
        ):
            chars[pos : pos + 2] = chars[pos + 1], chars[pos]
            pos += 1
        pos += 1
    rules = [
        (VOWEL_MODIFIERS, None, ""),
        ("ae", "iouy", ""),
        ("oy", "iuy", ""),
        ("u", "aeiou", "q"),
        ("i", "aeiouy", "g"),
    ]
    word_end_rule = ("ou", "aeoy", "q")
    for rule in rules if new_style else [*rules, word_end_rule]:
        first_chars, second_chars, excluded_prefix = rule
        padded_chars = ["\n"] * 3 + [char.lower() for char in chars] + ["\n"]
        last_match_end = 0
        for pos in range(len(chars)):
            prev_char, first, second, tone, next_char = padded_chars[pos : pos + 5]
            is_match = (
                tone in TONE_MARKS
                and first in first_chars
                and (second in second_chars if second_chars else second != "\n")
                and prev_char != excluded_prefix
            )
            if (
                is_match
                and pos > last_match_end
                and not (
                    rule == word_end_rule and (next_char.isalnum() or next_char == "_")
                )
            ):
                chars[pos - 1 : pos + 1] = chars[pos], chars[pos - 1]
                last_match_end = pos + 1
    return normalize("NFD", "".join(chars))


@pytest.mark.parametrize("form", ["NFC", "NFD"])
def test_known_spellings(spark, form):
    inputs, expected_old_style, expected_new_style = zip(*SPELLINGS)
    texts = [*(normalize(form, text) for text in inputs), None]
    assert evaluate_column_function(spark, canonical_tones, texts) == [
        *expected_old_style,
        None,
    ]
    assert evaluate_column_function(
        spark, partial(canonical_tones, new_style=True), texts
    ) == [*expected_new_style, None]


@pytest.mark.parametrize("new_style", [False, True])
def test_tone_placement_matches_reference_on_short_strings(spark, new_style):
    rng = random.Random(5)
    texts = [
        "".join(chars) for chars in itertools.product("aeiouyqgn\u0301\u031b", repeat=4)
    ]
    texts += [
        "".join(rng.choices("aeiouyAOUqQgn _\nđ" + TONE_MARKS + VOWEL_MODIFIERS, k=12))
        for _ in range(5000)
    ]
    normalize_tones = partial(canonical_tones, new_style=new_style, decomposed=True)
    assert evaluate_column_function(spark, normalize_tones, texts) == [
        _reference_tone_placement(text, new_style) for text in texts
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("hoàòaưãữệ q\u0323") | st.characters(codec="utf-8")),
        min_size=30,
        max_size=60,
    )
)
def test_tone_normalization_only_reorders_marks_and_ignores_unicode_form(spark, texts):
    normalized = evaluate_column_function(
        spark,
        canonical_tones,
        [normalize(form, text) for text in texts for form in ("NFC", "NFD")],
    )
    assert normalized[::2] == normalized[1::2]
    assert [sorted(normalize("NFD", text)) for text in normalized[::2]] == [
        sorted(normalize("NFD", t)) for t in texts
    ]


def test_decomposed_terms(spark, odd_folder):
    input_rows = rows(
        read_table(spark, odd_folder, "impressions"), "record_id", "search_term"
    )
    expected = [
        (
            record_id,
            *(
                text and _reference_tone_placement(text, new_style)
                for new_style in (False, True)
            ),
        )
        for record_id, text in input_rows
    ]
    assert rows(tones_decomposed(spark, odd_folder)) == expected


def test_accent_folding_and_detection(spark):
    texts = ["Bún  Đậu\t", "bun dau", " \u0301 ", "a\xa0b", "김밥", None]
    assert evaluate_column_function(spark, folded, texts) == [
        "bun dau",
        "bun dau",
        "",
        "a\xa0b",
        "김밥",
        None,
    ]
    assert evaluate_column_function(spark, has_accents, texts) == [
        True,
        False,
        True,
        False,
        False,
        None,
    ]


def _vocabulary(spark, terms, **options):
    records_df = make_df(
        spark,
        "impressions",
        with_record_defaults({"search_term": term} for term in terms),
    )
    return rows(build_sorted_vocabulary(records_df, **options), "sort_rank", "term")


def test_alphabetical_order(spark):
    expected_order = [
        "",
        "!",
        "]",
        "~",
        "1a",
        "Ba",
        "a",
        "an",
        "a ",
        "àa",
        "ả",
        "ã",
        "á",
        "ạ",
        "ă",
        "â",
        "da",
        "đa",
        "z",
    ]
    expected_order += ["\0", "\x01", "\n", " ", "ä", "ÿ", "Ａ", "🍜"]
    assert _vocabulary(
        spark, [*reversed(expected_order), normalize("NFD", "àa"), None]
    ) == list(enumerate(expected_order, 1))


def test_case_insensitive_sort_ranks_case_variants_equally(spark):
    ranked = _vocabulary(spark, ["đa", "an", "Ba", "ĐA", "àa", "1a"], ignore_case=True)
    assert ranked == [(1, "1a"), (2, "an"), (3, "àa"), (4, "Ba"), (5, "ĐA"), (5, "đa")]
