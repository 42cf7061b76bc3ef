"""Test strict JSON parsing. All malformed inputs are synthetic."""

import json
import random

from pyspark.sql.functions import map_values, transform

from tallybook.functions.strict_json import (
    json_type,
    deduplicate_map_keys,
    parse_object,
    parse_tagged_fields,
    get_tagged_value,
    strip_tag,
)
from tallybook.operators.cleaning import parse_lines
from tests.support import evaluate_column_function, make_log_lines_df, rows

SAMPLE = (
    r'{"a": "x\"à\u00e0", "b": [1, -2.5e3, {"c": null}], "d": {"e": true}, "f": 10}'
)


def _classify_with_python(text: str) -> str:
    def reject_constant(name):
        raise ValueError(name)

    if not text.strip(" \t\r\n"):
        return "blank"
    try:
        return (
            "object"
            if isinstance(json.loads(text, parse_constant=reject_constant), dict)
            else "skipped"
        )
    except ValueError:
        return "malformed"


def _generate_mutations(count: int) -> list[str]:
    rng = random.Random(3)
    texts = []
    for _ in range(count):
        text = rng.choice([SAMPLE, SAMPLE, f"[{SAMPLE}]", '"s"', "12", "{}"])
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"{}[]\",:\\ \t0-.ex'"])
                + text[pos + rng.choice([0, 1, 1, 7]) :]
            )
        texts.append(text)
    return texts


def test_line_classification_matches_strict_parser(spark):
    texts = [
        *(
            '{"a":1} junk',
            '{"a":1}{"a":2}',
            '{"a":1},{"a":2}',
            '{"a":1}]',
            '{"a":1}]}}',
            '{"a":1}],"items":[{}',
        ),
        *(
            '{"_seal":"0"} {}',
            '{"a":1,}',
            "{'a':1}",
            "{a:1}",
            '{"a":01}',
            '{"a":NaN}',
            '{"a":-Infinity}',
        ),
        *(
            '{"a":"\t"}',
            '{"a":"\\x"}',
            '{"a":1}//',
            "\ufeff{}",
            "\f",
            "\xa0",
            "1 2",
            "1,2",
            "nul",
            '""',
            "null",
            "[]",
        ),
        *(
            ' \t{"a":{"b":1,"b":2}}\r',
            '{"_damage":"x","_seal":2}',
            '{"a":1e999}',
            '{"":""}',
            "",
            " \t\r",
        ),
        *(
            "{",
            "}",
            " { ",
            " } ",
            "}{",
            "{,}",
            "{ \t}",
            '{,"a":1}',
            '1,"a":2',
            '1],"a":[2',
        ),
        *(SAMPLE[:end] for end in range(len(SAMPLE) + 1)),
        *_generate_mutations(4000),
    ]
    classified = rows(parse_lines(make_log_lines_df(spark, *texts)), "payload", "kind")
    assert [
        (text, kind) for text, kind in classified if kind != _classify_with_python(text)
    ] == []


def test_parse_object_preserves_nulls_and_returns_non_strings_as_json(spark):
    text = r'{"a": 1, "A": "\u00e0", "n": null, "o": {"a": [1, true]}, "a": "last", "z": "x", "z": null}'
    expected = {
        "a": "last",
        "n": None,
        "o": '{"a":[1,true]}',
        "z": None,
        "absent": "default",
    }
    [fields] = evaluate_column_function(
        spark,
        lambda line: parse_object(line, dict.fromkeys(expected, "default")),
        [text],
    )
    assert fields.items() >= expected.items()


def test_json_type_detection(spark):
    cases = {
        **dict.fromkeys(
            ['"7"', '""', '"true"', r'"\"{"', r'"\\"', '"' + r"\n" * 20_000 + '"'],
            "string",
        ),
        **dict.fromkeys(["7", "-0", "9" * 50], "integer"),
        **dict.fromkeys(["7.0", "1e2", "1E999"], "fraction"),
        **{
            "true": "boolean",
            "null": "null",
            '["x"]': "array",
            '{"k":1,"k":2}': "object",
        },
    }
    texts = [f'{{"k": {value}}}' for value in cases]
    types = evaluate_column_function(
        spark,
        lambda text: json_type(get_tagged_value(parse_tagged_fields(text), "k")),
        texts,
    )
    assert types == list(cases.values())


def test_strip_tag_extracts_only_string_values(spark):
    def extract_values(text):
        return transform(
            map_values(deduplicate_map_keys(parse_tagged_fields(text))),
            lambda value: strip_tag(value),
        )

    assert evaluate_column_function(
        spark, extract_values, [r'{"a": 0, "a": " \" \\", "b": "", "c": 1}']
    ) == [[None, "", ' " \\']]
