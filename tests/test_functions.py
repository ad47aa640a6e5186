"""Tests for column expressions, using values that can be verified by hand."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from homefeed.functions import geo, listing_fields, numbers, streets, times
from tests.tables import utc_time


@pytest.fixture
def value_of(spark):
    return lambda *columns: tuple(spark.range(1).select(*columns).first())


def test_detail_url_replaces_spaces_only_in_street(value_of):
    parts = F.lit("12 Oak  St"), F.lit("Alder Bay"), F.lit("90001")
    assert value_of(
        listing_fields.postal_address(*parts),
        listing_fields.detail_url(*parts, "https://homes.example/"),
        listing_fields.postal_address(F.lit(None), *parts[1:]),
    ) == (
        "12 Oak  St, Alder Bay, CA 90001",
        "https://homes.example/12-Oak--St-Alder Bay-CA-90001/",
        None,
    )


def test_share_of_price_truncates_toward_zero(value_of):
    cases = [(655_400, 0.7), (1_005, -0.1), (2**62, 2.0), (1, math.nan)]
    shares = (
        listing_fields.share_of_price(F.lit(price), rate) for price, rate in cases
    )
    assert value_of(*shares) == (458_779, -100, None, None)


def test_floor_division_rounds_down_and_is_exact(value_of):
    quotients = (numbers.floor_div(F.lit(n), 10) for n in (-11, -10, 9, 2**62 + 7))
    assert value_of(*quotients) == (-2, -1, 0, (2**62 + 7) // 10)


def test_utc_day_and_week_ignore_session_time_zone(value_of):
    sunday_night = F.lit(utc_time(-0.000001))
    monday = F.lit(utc_time(0))
    assert value_of(
        times.utc_day(sunday_night),
        times.utc_week(sunday_night),
        times.utc_week(monday),
    ) == (date(2023, 12, 31), date(2023, 12, 25), date(2024, 1, 1))


def test_great_circle_distance_handles_antimeridian(value_of):
    def make_point(longitude: float):
        return F.struct(
            F.lit(0.0).alias("latitude"), F.lit(longitude).alias("longitude")
        )

    antimeridian_distance, same_point_distance = value_of(
        geo.great_circle_metres(make_point(179.5), make_point(-179.5)),
        geo.great_circle_metres(make_point(12.3), make_point(12.3)),
    )
    assert antimeridian_distance == pytest.approx(
        math.radians(1) * geo.EARTH_RADIUS_METRES
    )
    assert same_point_distance == 0


def test_street_addresses_are_parsed_into_components(spark):
    cases = [
        (" 12B North Oak Avenue, Apt. 4-C", None, "12b", "n", "oak", "ave", "4-c"),
        ("7 Old  Mill Rd. #2", "Unit #9", "7", None, "old mill", "rd", "9"),
        ("North St # 3", " ", "", None, "north", "st", "3"),
        ("5 Row", None, "5", None, "row", None, None),
        (None, None, "", None, "", None, None),
    ]
    addresses = spark.createDataFrame(
        [case[:2] for case in cases], "street_address string, unit string"
    )
    parts = streets.with_address_parts(addresses).select(
        "street_address", "number", "direction", "name", "street_type", "unit"
    )
    assert list(map(tuple, parts.collect())) == [(case[0], *case[2:]) for case in cases]


def test_fuzzy_match_tolerates_typos_in_letters_but_not_digits(value_of):
    pairs = [
        ("oak st", "aok st"),
        ("oak st", "oaks st"),
        ("oak st", "elm st"),
        ("4 st", "5 st"),
    ]
    overlaps = (
        F.arrays_overlap(*(streets.fuzzy_match_keys(F.lit(name)) for name in pair))
        for pair in pairs
    )
    assert value_of(*overlaps) == (True, True, False, False)
