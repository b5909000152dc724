"""Test strict JSON parsing. All malformed inputs are synthetic."""

from __future__ import annotations

import json
from random import Random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionmill.functions.json_fields import is_json, parse_object
from tests.support import make_df, collect_rows

OBJECT_SCHEMA = "a: string, inner: struct<b: string>"
INVALID_JSON = object()


def parse_with_spark(spark, texts):
    df = make_df(spark, enumerate(texts), "n bigint, text string")
    return df.withColumn("v", parse_object(F.col("text"), OBJECT_SCHEMA))


def parse_with_python(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID_JSON


def assert_validity_matches_python(spark, texts) -> None:
    validity_df = parse_with_spark(spark, texts).select(
        "text", is_json(F.col("text")), F.col("v").isNotNull()
    )
    for text, is_valid, is_object in collect_rows(validity_df):
        value = parse_with_python(text)
        assert (is_valid, is_object) == (
            value is not INVALID_JSON,
            isinstance(value, dict),
        ), repr(text)


def test_accepts_only_a_single_complete_strict_json_value(spark):
    valid = ["{}", " { } ", '{"a":1}\r', '\t{"a":1}\n', '{"inner":"text"}']
    valid += ["null", "42", '"x"', "[{}]"]
    trailing = [
        '{"a":1}' + suffix for suffix in ("x", '{"a":2}', "}", "]", ",0]", ',"b":{}')
    ]
    truncated = [
        "",
        " ",
        "}",
        '{"a":1',
        '{"a":{"b":1}',
        '{"a":"}',
        '[{"a":1}',
        '{"a":[{"b":1}',
    ]
    nonstandard = [
        "{'a':1}",
        "{a:1}",
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"x":"\t"}',
        '{"x":"\\q"}',
    ]
    adversarial = ['{"_seal":1}', '{"_unfit":"x"}', '{"_seal":1} {}', '{"a":[tru 1]}']
    adversarial += ["\ufeff{}", "{}\x0c"]
    assert_validity_matches_python(
        spark, valid + trailing + truncated + nonstandard + adversarial
    )


def test_fuzzed_record_validity_matches_python(spark):
    rng = Random(1)
    valid_json = '{"a":[1,{"k":"é\\n"}],"inner":{"b":{"c":[true,null]},"d":-1.5e3},"e":{"f":"x"}}'

    def mutate_json() -> str:
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(text) + 1)
            end = start + rng.choice([0, 1, 1, 6, 99])
            text = (
                text[:start]
                + rng.choice(["", "", valid_json, *'{}[],:"\\ 0'])
                + text[end:]
            )
        return text

    assert_validity_matches_python(spark, {mutate_json() for _ in range(6000)})


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["a", "inner", "b", ""]), children, max_size=3),
    max_leaves=6,
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(JSON_VALUES, min_size=30, max_size=60))
def test_any_json_value_is_accepted(spark, values):
    assert_validity_matches_python(
        spark, [json.dumps(value, ensure_ascii=False) for value in values]
    )


def test_duplicate_keys_use_last_value(spark):
    texts = ['{"a":1,"a":2}', '{"a":1,"a":null}']
    texts += ['{"inner":{"b":1},"inner":0}', '{"inner":0,"inner":{"b":3}}']
    assert collect_rows(
        parse_with_spark(spark, texts).orderBy("n").select("v.a", "v.inner.b")
    ) == [
        ("2", None),
        (None, None),
        (None, None),
        (None, "3"),
    ]
