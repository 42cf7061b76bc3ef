"""PII pattern recognizers and the labeling functions (labelers) that vote on each candidate span.

A candidate is a struct with its ``kind``, the matched ``value`` and the context ``before`` and ``after`` it. A labeler
votes 1 (PII), -1 (not PII) or 0 (abstain). Patterns use possessive quantifiers and match only from the start of a
character run, which avoids stack overflows and quadratic runtime on long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "secret", "name")

# Gazetteers: common given names, titles, email TLDs, card issuer prefixes, country codes and access key prefixes.
_GIVEN_NAMES = (
    "Alice|Ana|Anna|Antonio|Barbara|Camille|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emily|Emma|Hans"
    "|Isabel|James|Jane|Javier|Jean|Jennifer|John|José|Joseph|Juan|Julia|Jürgen|Klaus|Laura|Linda|Louis|Lucía|Luis"
    "|Maria|María|Marie|Mary|Michael|Michel|Monika|Nicolas|Patricia|Paul|Peter|Pierre|Richard|Robert|Sabine|Sarah"
    "|Sophie|Stefan|Susan|Thomas|Ursula|William"
)
_TITLES = r"Mrs?\.?|Ms\.|Dr\.|Prof\.|Herrn?|Frau|Madame|Monsieur|Señora?"
_MAIL_DOMAINS = "com|org|net|edu|gov|io|de|es|fr|uk|vn"
_CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[47]|35|6011|62|65"
_COUNTRY_CODES = "1|7|3[0-49]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
_KEY_PREFIXES = "AKIA|AIza|gh[opsu]_|glpat-|[ps]k[-_]|xox[abp]-"
# Known non-PII values: role-based mailboxes, reserved and well-known public IPs, test card numbers and place names.
_NON_PERSONAL_PATTERNS = {
    "email": r"(?i)^(no-?reply|info|support|postmaster|webmaster)\b",
    "ip": r"^(0|10|127|192\.168|255)\.|^(1\.1\.1\.1|8\.8\.8\.8)$",
    "card": r"^(4111.?1111|4242.?4242|5555.?5555)",
    "name": r" (Airport|Avenue|College|Foundation|Hospital|License|Park|Street|University)$",
}
# Context keywords that suggest the following value is PII or a non-sensitive identifier.
_PII_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|correo|courriel",
    "ip": "ip|host|client|address",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security",
    "secret": "token|secret|key|password|passwd|bearer|auth",
}
_NON_PII_CONTEXT_KEYWORDS = "version|release|section|order|invoice|isbn|serial|tracking|commit|checksum|sha[0-9]*|md5|uuid"

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AREA_CODE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])"
_NAME_WORD = r"\p{Lu}\p{Ll}++"


@dataclass(frozen=True)
class PatternRecognizer:
    """Defines a candidate regex ``pattern``, applied only to text that matches the ``hint`` prefilter.

    Valid matches of a ``base`` recognizer are accepted regardless of the votes.
    """

    kind: str
    hint: str
    pattern: str
    base: bool = False


RECOGNIZERS = (
    PatternRecognizer(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    PatternRecognizer(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", base=True
    ),
    PatternRecognizer("card", "[0-9]", r"[0-9](?:[ -]?[0-9]){12,}+", base=True),
    PatternRecognizer("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", base=True),
    # Catch numbers that a base pattern merges with adjacent ones, and phone numbers without a country code.
    PatternRecognizer("card", "[0-9]", r"(?<![0-9])[0-9]{15,19}+(?![0-9])"),
    PatternRecognizer(
        "phone",
        "[0-9]",
        r"(?:\+[0-9]{1,3} |(?<![0-9]))" + _AREA_CODE + "[0-9]{3}[.-][0-9]{4}(?![0-9])",
    ),
    PatternRecognizer(
        "phone", "[0-9]", r"(?<![0-9] ?)0[1-9][0-9]{0,3}(?: [0-9]{2,8}+){1,4}+"
    ),
    PatternRecognizer(
        "ssn", "[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
    ),
    PatternRecognizer(
        "secret",
        "[0-9]",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
    ),
    PatternRecognizer(
        "email",
        r"[\[(]at",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[\w-]++(?:{_DOT}[\w-]++)++",
    ),
    PatternRecognizer(
        "name",
        "",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{_GIVEN_NAMES}) |(?<=\b(?:{_TITLES}) )(?:{_NAME_WORD} )?){_NAME_WORD}",
    ),
)


def is_valid(span: Column) -> Column:
    """Return whether the value passes the validation rules for its kind, or null if the kind has no rules."""
    digits = regexp_replace(span["value"], "[^0-9]", "")
    return _dispatch_by_kind(
        span,
        email=lit(True),
        ip=span["value"].rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"),
        card=length(digits).between(13, 19) & _passes_luhn(digits),
        phone=length(digits).between(8, 15),
        ssn=~span["value"].rlike("^(000|666|9)|-00-|-0000"),
    )


def is_definite_pii(span: Column) -> Column:
    """Return whether a base match counts as PII regardless of the votes. Card numbers need at least 16 digits."""
    meets_min_length = (span["kind"] != "card") | (
        regexp_count(span["value"], lit("[0-9]")) >= 16
    )
    return is_valid(span) & meets_min_length


def _dispatch_by_kind(span: Column, **conditions: Column) -> Column:
    return coalesce(
        *(
            when(span["kind"] == kind, condition)
            for kind, condition in conditions.items()
        )
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    weighted = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    digit_sums = transform(
        weighted, lambda term: when(term > 9, term - 9).otherwise(term)
    )
    return aggregate(digit_sums, lit(0), lambda acc, term: acc + term) % 10 == 0


def _vote(condition: Column, if_true: int, if_false: int = 0) -> Column:
    return coalesce(condition.cast("int") * (if_true - if_false) + if_false, lit(0))


def _vote_valid_value(span: Column) -> Column:
    return _vote(is_valid(span), 1, -1)


def _vote_common_format(span: Column) -> Column:
    patterns = {
        "email": r"[A-Za-z]{2}$",
        "ip": r"^([0-9]{1,3}\.){3}[0-9]{1,3}$",
        "card": r"^([0-9]{4}[ -]?){3}[0-9]{4}$|^3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{5}$",
        "phone": r"^\+?([ .-]?\(?[0-9]\)?){9,13}$",
    }
    return _vote(
        _dispatch_by_kind(
            span,
            **{
                kind: span["value"].rlike(pattern) for kind, pattern in patterns.items()
            },
        ),
        1,
        -1,
    )


def _vote_placeholder(span: Column) -> Column:
    return _vote(
        regexp_replace(span["value"], r"\W", "").rlike(
            r"(?i)(.)\1{6}|1234567|your|changeme"
        ),
        -1,
    )


def _vote_dictionary_match(span: Column) -> Column:
    patterns = {
        "email": rf"(?i)\b({_MAIL_DOMAINS})$",
        "card": f"^({_CARD_ISSUERS})",
        "phone": rf"^\+({_COUNTRY_CODES})",
        "secret": f"^({_KEY_PREFIXES})",
        "name": f"^({_GIVEN_NAMES}) ",
    }
    has_match = _dispatch_by_kind(
        span,
        **{kind: span["value"].rlike(pattern) for kind, pattern in patterns.items()},
    )
    # Only the card issuer list is complete enough to treat a miss as a negative vote.
    return when(span["kind"] == "card", _vote(has_match, 1, -1)).otherwise(
        _vote(has_match, 1)
    )


def _vote_non_personal(span: Column) -> Column:
    return _vote(
        _dispatch_by_kind(
            span,
            **{
                kind: span["value"].rlike(pattern)
                for kind, pattern in _NON_PERSONAL_PATTERNS.items()
            },
        ),
        -1,
    )


def _vote_pii_context(span: Column) -> Column:
    patterns = {
        kind: rf"(?iu)(?<!\p{{L}})({keywords})(?!\p{{L}}).{{0,16}}$"
        for kind, keywords in _PII_CONTEXT_KEYWORDS.items()
    }
    patterns["name"] = rf"\b({_TITLES}|Dear|name is|[Nn]ame:) $"
    return _vote(
        _dispatch_by_kind(
            span,
            **{
                kind: span["before"].rlike(pattern)
                for kind, pattern in patterns.items()
            },
        ),
        1,
    )


def _vote_non_pii_context(span: Column) -> Column:
    return _vote(
        span["before"].rlike(
            rf"(?i)\b({_NON_PII_CONTEXT_KEYWORDS})\b( number| no| id)?\W*$"
        ),
        -1,
    )


def _vote_partial_match(span: Column) -> Column:
    starts_mid_token = span["before"].rlike(r"([\p{L}\p{N}/]|[0-9]\.)\z")
    return _vote(starts_mid_token | span["after"].rlike(r"^([\p{L}\p{N}]|\.[0-9])"), -1)


LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex: keeps the rules of its kind": _vote_valid_value,
    "regex: has the usual form": _vote_common_format,
    "regex: is a placeholder": _vote_placeholder,
    "gazetteer: has a listed part": _vote_dictionary_match,
    "gazetteer: identifies nobody": _vote_non_personal,
    "context: is announced": _vote_pii_context,
    "context: is announced as harmless": _vote_non_pii_context,
    "context: is part of something longer": _vote_partial_match,
}
