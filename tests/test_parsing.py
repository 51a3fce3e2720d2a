"""Compare the JSON and CSV parsers with Python's on synthetic, often malformed, input."""

import csv
import io
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playledger.functions.csv_text import split_cells, split_records, unquote
from playledger.functions.json_text import is_valid_json, extract_json_scalar
from playledger.operators.responses import flatten_responses, validate_responses
from playledger.schemas import AD_RESPONSES
from tests.builders import row_multiset, apply_column_function, make_df

few_large_examples = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)

JSON_VALUES = [
    '"a"',
    '""',
    '"[x"',
    '"{}"',
    '"null"',
    r'"ä\""',
    '"ä "',
    "0",
    "12",
    "-3",
    "true",
]
JSON_VALUES += [
    "null",
    '{"uid":"inner"}',
    '["a"]',
    "9" * 45,
    "007",
    "NaN",
    "'a'",
    '"\t"',
    "",
]
JSON_VALUES += [
    "12.50",
    "0.0005",
    "12345678.90",
    "-0",
    "1E+2",
    '"1.0"',
    r'"\\"',
    "1.",
    "-.5",
]
json_members = st.tuples(
    st.sampled_from(['"uid"', '"uid" ', r'"uid"', '"UID"', '"level"']),
    st.sampled_from(JSON_VALUES),
).map(":".join)
json_texts = st.tuples(
    st.sampled_from(["{", "{", "{", " {", "[{", ""]),
    st.lists(json_members, max_size=3).map(",".join),
    st.sampled_from(["}", "}", "}", "}\n", "", ",}", "}}", "}]", "},1", "} x", "}]}"]),
    st.sampled_from(
        [
            "",
            "",
            "",
            "",
            "",
            '],"x":[1',
            ',"x":1',
            '],"closed":true}',
            ',"closed":true}',
        ]
    ),
).map("".join)

csv_pieces = st.sampled_from(['"', '""', ",", ",", "\n", "\r\n", "a", " ", "é"])
csv_texts = st.lists(csv_pieces).map("".join)


def refuse(constant):
    raise ValueError(constant)


def parse_with_python(text):
    """Return whether the text is valid JSON, and its scalar uid as a string or None."""
    try:
        document = json.loads(
            text, parse_constant=refuse, parse_float=str, parse_int=str
        )
    except ValueError:
        return False, None
    uid = document.get("uid") if isinstance(document, dict) else None
    if uid is None or isinstance(uid, dict | list):
        return True, None
    return True, uid if isinstance(uid, str) else json.dumps(uid)


def csv_cells(document):
    records = split_records(document)
    return F.transform(records, lambda line: F.transform(split_cells(line), unquote))


@few_large_examples
@given(st.lists(json_texts, min_size=150, max_size=150))
def test_json_parsing_matches_stdlib(spark, texts):
    results = apply_column_function(
        spark,
        lambda text: F.struct(is_valid_json(text), extract_json_scalar(text, "uid")),
        texts,
    )
    assert dict(zip(texts, map(tuple, results))) == {
        text: parse_with_python(text) for text in texts
    }


@few_large_examples
@given(st.lists(csv_texts, min_size=100, max_size=100))
def test_csv_parsing_matches_stdlib(spark, texts):
    expected = {
        t: [row for row in csv.reader(io.StringIO(t, newline="")) if row] for t in texts
    }
    assert dict(zip(texts, apply_column_function(spark, csv_cells, texts))) == expected


def test_payload_parsing_preserves_numeric_literals_and_rejects_json_injection(spark):
    payloads = ['{"uid":12345678.90}', '{"n":1.0,"uid":0.0005}', '{"uid":"a"}],"x":[1']
    results = apply_column_function(
        spark,
        lambda text: F.struct(is_valid_json(text), extract_json_scalar(text, "uid")),
        payloads,
    )
    assert results == [(True, "12345678.90"), (True, "0.0005"), (False, None)]


def test_response_parsing_preserves_numeric_literals_and_rejects_json_injection(spark):
    action = '{"action_type":"mobile_app_install","1d_click":2.0}'
    bodies = [
        '{"data":[{"spend":12.50,"reach":0.0005,"clicks":7,"actions":[%s]}]}' % action
    ]
    bodies.append('{"data":[{"spend":"1"}]}],"x":[1')
    validated_df = validate_responses(
        make_df(spark, AD_RESPONSES, [{"body": body} for body in bodies])
    )
    assert row_multiset(validated_df, "reason") == {(None,): 1, ("invalid_json",): 1}
    records = row_multiset(
        flatten_responses(validated_df), "spend", "reach", "clicks", "install_click"
    )
    assert records == {("12.50", "0.0005", "7", "2.0"): 1}


def test_large_inputs_do_not_cause_stack_overflow(spark):
    members = "".join(f'"m{number}":{number},' for number in range(50_000))
    payloads = ["{" + members + '"uid":"a"}', '{"uid":"' + "x" * 500_000]
    assert apply_column_function(
        spark, lambda text: extract_json_scalar(text, "uid"), payloads
    ) == ["a", None]
    [[record]] = apply_column_function(
        spark, csv_cells, ['"' + 'a""\n' * 100_000 + '"' + ",b" * 50_000]
    )
    assert record == ['a"\n' * 100_000] + ["b"] * 50_000
