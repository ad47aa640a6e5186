"""Tests for encoding and decoding the wire format. The malformed payloads are synthetic."""

import json
import math

import pytest
from pyspark.sql import functions as F

from homefeed.operators.messages import (
    classify_messages,
    decode_listings,
    encode_listings,
)
from homefeed.operators.publishing import drafts_to_messages
from homefeed.plans import publishing, topic
from homefeed.schema import FIELDS, LISTING_COLUMNS
from homefeed.sources.tables import read_table
from tests.compare import assert_rows
from tests.tables import (
    NEW_YEAR_MS,
    utc_time,
    make_df,
    make_messages,
    naive_time,
    payload,
    write_tables,
)

# (payload, city, price, bedrooms, is_readable, is_corrupt)
DECODING_CASES = [
    (b'{"city": "A", "price": 5, "bedrooms": 2, "x": [1]}', "A", 5.0, 2, True, False),
    (b' {\r\n"city" : 12 } ', "12", None, None, True, False),
    (b'{"City": "A", "price": "NaN"}', None, math.nan, None, True, False),
    (b'{"price": "-Infinity"}', None, -math.inf, None, True, False),
    (b"{}", None, None, None, True, False),
    (b'{"price": "12", "city": "A"}', "A", None, None, True, True),
    (b'{"price": "+INF", "city": "A"}', "A", None, None, True, True),
    (b'{"bedrooms": 2.5, "price": 1e3}', None, 1000.0, None, True, True),
    (b'{"bedrooms": 3000000000, "city": "A"}', "A", None, None, True, True),
    (b'{"bedrooms": {"a": [1]}, "city": "A"}', "A", None, None, True, True),
    (b'{"city": "A", "price": 5', None, None, None, False, True),
    (b'[{"city": "A"}]', None, None, None, False, True),
    (b"{'city': 'A'}", None, None, None, False, True),
    (b'{"city": "Pe\xf1a"}', None, None, None, False, True),
    (b"null", None, None, None, False, True),
    (b" ", None, None, None, False, True),
    (b"", None, None, None, False, False),
    (None, None, None, None, False, False),
]
CLASSIFICATION_CASES = [
    (None, "missing"),
    (b"", "empty"),
    (b"\xff{}", "not_utf8"),
    (b" \n", "not_json"),
    (b"ping", "not_json"),
    (b'{"a": {"b": 1}', "not_json"),
    (b'{"a": "cut', "not_json"),
    (b'\n{"a":\r\n1}', "object"),
    (b"[1, {}]", "array"),
    (b"null", "scalar"),
    (b'"{"', "scalar"),
    (b"-1.5e3", "scalar"),
]


def make_messages_df(spark, payloads):
    return make_df(spark, "topic_messages", make_messages(payloads))


def test_invalid_value_nulls_one_field_and_malformed_payload_nulls_all(spark):
    columns = ["city", "price", "bedrooms"]
    decoded_df = decode_listings(
        make_messages_df(spark, [case[0] for case in DECODING_CASES]), columns
    )
    assert_rows(
        decoded_df.select("msg_offset", *columns, "is_readable", "is_corrupt"),
        [(offset, *case[1:]) for offset, case in enumerate(DECODING_CASES)],
    )


def test_classifies_each_payload_type(spark):
    classified_df = classify_messages(
        make_messages_df(spark, [content for content, _ in CLASSIFICATION_CASES])
    )
    assert_rows(
        classified_df.select("msg_offset", "verdict"),
        [(offset, verdict) for offset, (_, verdict) in enumerate(CLASSIFICATION_CASES)],
    )


def test_timestamps_are_milliseconds_from_1970_to_9999(spark):
    timestamps = [NEW_YEAR_MS + 1500, -1, 253_402_300_800_000, str(NEW_YEAR_MS)]
    messages_df = make_messages_df(
        spark, [json.dumps({"timestamp": ts}).encode() for ts in timestamps]
    )
    decoded_df = decode_listings(messages_df, ["event_time"]).select(
        "event_time", "is_corrupt"
    )
    assert_rows(
        decoded_df,
        [(naive_time(1.5), False), (None, False), (None, False), (None, True)],
    )


def test_native_time_unit_parses_seconds_and_iso_strings(spark):
    seconds = b'{"timestamp": 1704067260}'
    iso = b'{"timestamp": "2024-01-01T00:00:05Z"}'
    messages_df = make_messages_df(spark, [seconds, iso])
    decoded_df = decode_listings(messages_df, ["event_time"], time_unit="native")
    assert_rows(decoded_df.select("event_time"), [(naive_time(60),), (naive_time(5),)])
    with pytest.raises(ValueError, match="time_unit"):
        decode_listings(messages_df, time_unit="hours")


def test_auto_time_unit_detects_each_format(spark):
    seconds = NEW_YEAR_MS // 1000
    timestamps = [
        seconds,
        seconds * 10**3,
        seconds * 10**6,
        "2024-01-01T00:00:00Z",
        -1,
        "soon",
    ]
    messages_df = make_messages_df(
        spark, [json.dumps({"timestamp": ts}).encode() for ts in timestamps]
    )
    decoded_df = decode_listings(messages_df, ["event_time"], time_unit="auto")
    assert_rows(decoded_df.select("event_time"), [(naive_time(0),)] * 4 + [(None,)] * 2)


def test_dotted_keys_are_flat_and_keys_can_be_renamed(spark):
    flat = payload(0, daysListed=4, **{"listingSubType.is_FSBA": True})
    nested = payload(0, daysOnSite=4, listingSubType={"is_FSBA": True})
    columns = ["is_fsba", "days_on_site"]
    renamed = {"days_on_site": "daysListed"}
    decoded_df = decode_listings(
        make_messages_df(spark, [flat, nested]), columns, renamed_keys=renamed
    )
    assert_rows(decoded_df.select(*columns), [(True, 4), (None, None)])


def test_zpid_is_encoded_as_json_number_only_when_lossless(spark):
    zpids = ["19000001", "007", "1" * 19, "", None]
    events = [{"zpid": zpid, "event_time": utc_time(0.0019)} for zpid in zpids]
    encoded_df = encode_listings(make_df(spark, "listing_events", events))
    messages = [json.loads(row.payload) for row in encoded_df.collect()]
    assert [message["zpid"] for message in messages] == [19_000_001, *zpids[1:]]
    assert all(list(message) == [field.key for field in FIELDS] for message in messages)
    assert messages[0]["timestamp"] == NEW_YEAR_MS + 1


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_republished_events_round_trip(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    messages_df = publishing.republish_listing_events(spark, data_dir)
    truncated_time = F.timestamp_millis(F.unix_millis("event_time"))
    events_df = read_table(spark, data_dir, "listing_events")
    expected_df = events_df.withColumn("event_time", truncated_time).select(
        *LISTING_COLUMNS
    )
    assert_rows(
        decode_listings(messages_df).select(
            "key_count", "null_count", "is_corrupt", *LISTING_COLUMNS
        ),
        [(44, row.count(None), False, *row) for row in expected_df.collect()],
    )


def test_message_preview_contains_derived_fields(spark, awkward_tables):
    previews = publishing.encode_listings(spark, awkward_tables).collect()
    messages_by_draft_id = {row.draft_id: json.loads(row.payload) for row in previews}
    assert len(messages_by_draft_id) == 300
    for row in publishing.listing_valuations(spark, awkward_tables).collect():
        keys = (
            "price",
            "zestimate",
            "rentZestimate",
            "taxAssessedValue",
            "priceChange",
        )
        assert tuple(messages_by_draft_id[row.draft_id][key] for key in keys) == row[1:]


def test_integer_draft_zpid_is_always_encoded_as_number(spark):
    zpids = [0, -5, 10**18]
    drafts_df = make_df(
        spark, "listing_drafts", [{"zpid": zpid, "price": 7} for zpid in zpids]
    )
    messages = [
        json.loads(row.payload) for row in drafts_to_messages(drafts_df).collect()
    ]
    assert [repr(message["zpid"]) for message in messages] == list(map(repr, zpids))
    assert all(repr(message["price"]) == "7" for message in messages)


def test_fallback_key_is_used_only_when_canonical_key_is_absent(spark, folder):
    nested = b'"listingSubType": {"is_FSBA": "no", "is_openHouse": true, "is_newHome": false}'
    cases = [
        (b'{"City": " A", "daysListed": 3}', " A", 3, None, None, None, 2),
        (b'{"\\u0043ity": [1], "daysListed": "3"}', "[1]", None, None, None, None, 1),
        (
            b'{"city": null, "City": "A", "daysOnSite": 2.5, "daysListed": 3}',
            *[None] * 5,
            0,
        ),
        (
            b'{"city": "B", "City": "A", "DAYSLISTED": 3}',
            "B",
            None,
            None,
            None,
            None,
            0,
        ),
        (
            b'{%s, "listingSubType.is_newHome": true}' % nested,
            None,
            None,
            None,
            True,
            True,
            1,
        ),
        (
            b'{"listingSubType": "{\\"is_FSBA\\": true}", "City": "A"}',
            "A",
            *[None] * 4,
            1,
        ),
        (b'{"listingSubType": [{"is_FSBA": true}]}', *[None] * 5, 0),
        (b'{"City": "A", "daysListed": 3', *[None] * 5, 0),
        (None, *[None] * 5, 0),
    ]
    data_dir = write_tables(
        folder, topic_messages=make_messages(case[0] for case in cases)
    )
    ingested_df = topic.key_mapped_ingest(spark, data_dir, f"{folder}/out")
    flags = ("is_fsba", "is_open_house", "is_new_home")
    assert_rows(
        ingested_df.select(
            "msg_offset", "city", "days_on_site", *flags, "mapped_fields"
        ),
        [(offset, *case[1:]) for offset, case in enumerate(cases)],
    )
    assert set(LISTING_COLUMNS) <= set(
        spark.read.parquet(f"{folder}/out/listings").columns
    )


def test_key_map_affects_only_mapped_fields(spark, small_tables):
    messages_df = read_table(spark, small_tables, "topic_messages")
    unmapped_columns = [column for column in LISTING_COLUMNS if column != "city"]
    mapped_df = decode_listings(messages_df, key_map={"city": "City"})
    assert_rows(
        mapped_df.select(unmapped_columns),
        decode_listings(messages_df).select(unmapped_columns).collect(),
    )
    with pytest.raises(ValueError, match="town"):
        decode_listings(messages_df, key_map={"town": "City"})
