"""Test contact removal, canonicalisation and hashing. Contacts and malformed JSON are synthetic."""

import json

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.operators import payloads
from jobtide.operators.staging import with_ad_fields
from tests.model import values
from tests.support import collect_dicts, collect_tuples


def run_operator(operator, spark, texts, **options):
    df = spark.createDataFrame(
        pa.table({"payload": pa.array(list(texts), pa.string())})
    )
    return collect_dicts(operator(df.coalesce(1), **options))


def test_known_payload_hash_is_stable(spark):
    text = '{"title": "Data Engineer", "active": true, "location": {"city": "Oslo"}}'
    [row] = run_operator(payloads.hash_payloads, spark, [text])
    assert (
        row["payload_hash"]
        == "715bc915d2d113bac6812feff7cca0f4a440228134ce5eb5a31a28622446538f"
    )


def test_payloads_are_serialised_as_canonical_json(spark):
    cases = {
        '{"b": [2, 1], "a": {"z": null, "B": true}}': '{"a":{"B":true,"z":null},"b":[2,1]}',
        '{"n": [1.0, -0.0, -0, 1E2, 0.0001]}': '{"n":[1.0,-0.0,0,100.0,0.0001]}',
        '{"n": [0.00001, 15e15, 1e22]}': '{"n":[1e-05,1.5e+16,1e+22]}',
        '{"n": ' + "9" * 5000 + "}": '{"n":' + "9" * 5000 + "}",
        r'{"s": "\u001Få\/\u000a\u007f"}': '{"s":"\\u001få/\\n\x7f"}',
        '{"😀": 1, "～": 2}': '{"～":2,"😀":1}',
        '{"a": NaN, "a": 2}': '{"a":2}',
        '{"contactList": null, "ContactList": 1}': '{"ContactList":1}',
        '{"contactList": [NaN], "meta": {"contactList": []}}': '{"meta":{"contactList":[]}}',
    }
    rows = run_operator(payloads.prepare_payloads, spark, cases)
    assert [row["payload"] for row in rows] == list(cases.values())


def test_deeply_nested_json_is_valid(spark):
    depth = 30_000
    [row] = run_operator(
        payloads.prepare_payloads,
        spark,
        ['{"b": [1.0, ' * depth + "{}" + '], "a": []}' * depth],
    )
    assert row["payload"] == '{"a":[],"b":[1.0,' * depth + "{}" + "]}" * depth


def test_minimised_payloads_can_be_validated_and_canonicalised(spark):
    texts = ['{"b": 1, "a": 2}', '{"contactList": null}', "[]"]
    reasons = [
        row["reject_reason"]
        for row in run_operator(payloads.validate_payloads, spark, texts)
    ]
    assert reasons == [None, "not_minimised", "not_object"]
    canonical = [
        row["payload"]
        for row in run_operator(payloads.canonicalise_payloads, spark, texts)
    ]
    assert canonical == ['{"a":2,"b":1}', None, None]


def test_rejected_rows_have_reason_and_null_payload_and_hash(spark):
    texts_by_reason = {
        "invalid_json": [
            None,
            "",
            "{} {}",
            "{'a': 1}",
            '{"a": 01}',
            '{"a": "\n"}',
            "\ufeff{}",
        ],
        "not_object": ["null", "[]", '"text"', "42", "NaN"],
        "non_finite": ['{"a": [NaN]}', '{"a": -Infinity}', '{"a": 1e999}'],
    }
    texts_by_reason["invalid_json"] += [r'{"a": "\ud800"}', '{"a": ' + "[" * 200_000]
    for reason, texts in texts_by_reason.items():
        expected = {"payload": None, "payload_hash": None, "reject_reason": reason}
        assert run_operator(payloads.prepare_payloads, spark, texts) == [
            expected
        ] * len(texts)


def test_payload_with_contacts_is_not_hashed(spark):
    rows = run_operator(
        payloads.hash_payloads, spark, ['{"contactList": [], "a": NaN}']
    )
    assert rows == [
        {"payload": None, "payload_hash": None, "reject_reason": "not_minimised"}
    ]


def test_custom_private_keys_are_removed(spark):
    [row] = run_operator(
        payloads.minimise_payloads, spark, ['{"a": 1, "b": 2}'], private_keys=["a"]
    )
    assert row["payload"] == '{"b":2}'


def test_unpaired_surrogate_does_not_corrupt_other_fields(spark):
    payload = r'{"title": "cut \ud83d", "sector": "Public"}'
    table = pa.table({"source_status": ["ACTIVE"], "current_payload": [payload]})
    staged_df = with_ad_fields(spark.createDataFrame(table), "title", "sector")
    assert collect_tuples(staged_df.select("title", "sector")) == [
        (r"cut \ud83d", "Public")
    ]


JSON_KEYS = st.text(max_size=3) | st.just("contactList")
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(JSON_KEYS, inner, max_size=3),
    max_leaves=6,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(JSON_KEYS, JSON_VALUES, max_size=4), min_size=5, max_size=10
    )
)
def test_json_formatting_and_contacts_do_not_affect_result(spark, documents):
    originals = [json.dumps(document, ensure_ascii=False) for document in documents]
    reformatted = [
        json.dumps(dict(reversed(d.items()), contactList=[1]), indent=2)
        for d in documents
    ]
    rows = run_operator(payloads.prepare_payloads, spark, originals + reformatted)
    assert [tuple(row.values()) for row in rows] == [
        *map(values.prepare, documents)
    ] * 2
