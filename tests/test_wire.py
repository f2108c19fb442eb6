"""Decoding of message values that are not, or not only, one JSON object."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulsewire.operators import wire

# Values made up for the test, some of them damaged on purpose.
VALUES = [
    ('{"id": "1", "created_at": "2024-01-01T00:00:00Z"}', "1", None),
    (' {"id": "2"}\n', "2", "no_time"),
    ('{"id": "3", "created_at": "soon"}', "3", "bad_time"),
    ("{}", None, "no_time"),
    ('{"id": "4"} and more', None, "bad_json"),
    ('{"id": "5"}{"id": "6"}', None, "bad_json"),
    ('{"id": "5"}, {"id": "6"}', None, "bad_json"),
    ("{'id': '7'}", None, "bad_json"),
    ('{"id": "8", ', None, "bad_json"),
    ('[{"id": "9"}]', None, "bad_json"),
    ("null", None, "bad_json"),
    ("  ", None, "bad_json"),
    ("", None, "bad_json"),
    (None, None, "null_value"),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(i, None if text is None else text.encode()) for i, (text, _, _) in enumerate(VALUES)]
    return spark.createDataFrame(rows, "offset int, value binary")


def test_only_a_single_json_object_is_decoded(messages):
    got = wire.parse_messages(messages, keep=("offset",)).orderBy("offset").collect()
    assert [r["id"] for r in got] == [wanted for _, wanted, _ in VALUES]


def test_every_undated_message_has_its_reason(messages):
    got = wire.parse_with_reason(messages, keep=("offset",)).orderBy("offset").collect()
    assert [r["reason"] for r in got] == [reason for _, _, reason in VALUES]


def test_only_one_whole_object_is_a_message_and_numbers_keep_their_text(spark):
    cases = {
        '{"id":"1"}': "1", ' {"id":"1"} ': "1", '{"id":1.50,"x":"a: 5, \\"y\\":7"}': "1.50", '{"id":1e3}': "1e3", '{"id":-0.0}': "-0.0",
        '{"id":"1"}]': None, '{"id":"1"}] junk': None, '{"id":"1"} junk': None, '{"id":"1"},{"id":"2"}': None, '{"id":NaN}': None,
        '{"id":01}': None, '{"id":1.}': None, "[1]": None, "5": None, "": None,
    }
    df = spark.createDataFrame([(text, text.encode()) for text in cases], "text string, value binary")
    assert {r["text"]: r["id"] for r in df.select("text", wire.decode_value(F.col("value"))["id"].alias("id")).collect()} == cases
