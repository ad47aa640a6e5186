"""Tests for address matching and nearest comparables. All addresses are synthetic."""

import math
import random
import re
from collections import defaultdict
from itertools import combinations
from statistics import fmean

from homefeed.functions.geo import EARTH_RADIUS_METRES
from homefeed.operators import comparables
from homefeed.operators.addresses import get_latest_match_fields, match_addresses
from homefeed.plans.listings import agent_listing_matches, fuzzy_address_matching
from homefeed.sources.tables import read_table
from tests.compare import assert_rows, counted_work
from tests.tables import make_df, stored_events

HOME = {
    "street_address": "12 Juniper Street",
    "zipcode": "90001",
    "latitude": 34.0,
    "longitude": -118.0,
    "living_area": 1500,
    "bedrooms": 3,
}
SAME_HOME_VARIANTS = (
    {},
    {"street_address": " 12 JUNIPER ST."},
    {
        "street_address": "12 Junpier St",
        "latitude": 34.0002,
        "living_area": 1530,
        "zipcode": None,
    },
    {"street_address": "12 Juniper St #2"},
    {"latitude": 0.0, "longitude": 0.0},
    {"latitude": math.nan, "longitude": None},
    {"living_area": None, "bedrooms": None},
)
OTHER_HOMES = (
    {"street_address": "14 Juniper Street"},
    {"street_address": "12 Sycamore Street"},
    {"zipcode": "90002", "latitude": 35.0},
    {"street_address": None},
)


def get_matched_groups(spark, overrides: list[dict]) -> set[frozenset[int]]:
    """Return the groups of matched listings as sets of indices into `overrides`."""
    rows = [{"zpid": n, **HOME, **override} for n, override in enumerate(overrides)]
    groups = defaultdict(set)
    for match in match_addresses(make_df(spark, "agent_listings", rows)).collect():
        groups[match.property_id].add(match.zpid)
    return set(map(frozenset, groups.values()))


def test_matches_address_variants_and_excludes_other_homes(spark):
    variants = [*SAME_HOME_VARIANTS, *OTHER_HOMES]
    events = [
        {"zpid": f"{n:02}", **HOME, **override} for n, override in enumerate(variants)
    ]
    match_fields_df = get_latest_match_fields(
        make_df(spark, "listing_events", [*events, *events, HOME])
    )
    assert_rows(
        match_addresses(match_fields_df).drop("street_address"),
        [
            (event["zpid"], "00", len(SAME_HOME_VARIANTS))
            for event in events[: len(SAME_HOME_VARIANTS)]
        ],
    )


def test_similar_addresses_are_not_merged_through_ambiguous_listing(spark):
    long_name = "Juniper" * 12
    long_unit = "penthouse-north-east-wing"
    homes = [
        ["5 Elm St Apt 1", "5 Elm Street #1"],
        ["5 Elm St Apt 2", {"street_address": "5 Elm St", "unit": "Unit 2"}],
        ["5 Elm St"],
        ["4 North Main St", "4 N Main Street"],
        ["4 South Main St"],
        ["4 Main St"],
        ["6 Oak Ave"],
        ["6 Oak Rd"],
        ["7 Ash Ct", {"street_address": "7 Ash Ct", "living_area": 1560}],
        [{"street_address": "7 Ash Ct", "living_area": 900}],
        ["8 Fir Row"],
        [{"street_address": "8 Fir Row", "latitude": 34.04}],
        [{"street_address": "8 Fir Row", "latitude": None}],
        [
            f"9 {long_name} Rd #{long_unit}",
            f"9 {long_name[:70]}x{long_name[71:]} Rd Ste {long_unit}",
        ],
        [f"9 {long_name} Rd #{long_unit}s"],
        [{"street_address": "3 Yew Walk", "latitude": 0.0}] * 2,
    ]
    labelled = [
        (home_id, listing)
        for home_id, listings in enumerate(homes)
        for listing in listings
    ]
    overrides = [
        x if isinstance(x, dict) else {"street_address": x} for _, x in labelled
    ]
    assert get_matched_groups(spark, overrides) == {
        frozenset(i for i, (label, _) in enumerate(labelled) if label == home_id)
        for home_id, listings in enumerate(homes)
        if len(listings) > 1
    }


def photo_recall(matches_df, listings: list[dict]) -> float:
    """Return match recall over listing pairs that share a photo but differ in address spelling.

    Photos shared by listings with different units are excluded, as those must not match.
    """
    property_id_by_zpid = {
        match.zpid: match.property_id for match in matches_df.collect()
    }
    listings_by_photo = defaultdict(set)
    units_by_photo = defaultdict(set)
    for row in listings:
        if row["zpid"] and row["street_address"] and row["img_src"]:
            listings_by_photo[row["img_src"]].add((row["zpid"], row["street_address"]))
            units_by_photo[row["img_src"]].update(
                re.findall(r"#(\w+)", row["street_address"])
            )
    pairs = {
        (left, right)
        for photo, photo_listings in listings_by_photo.items()
        for (left, left_street), (right, right_street) in combinations(
            sorted(photo_listings), 2
        )
        if left != right
        and left_street != right_street
        and len(units_by_photo[photo]) < 2
    }
    return fmean(
        property_id_by_zpid.get(left, left) == property_id_by_zpid.get(right, right)
        for left, right in pairs
    )


def test_fuzzy_matching_recall_against_photo_ground_truth(spark, large_tables):
    events = stored_events(large_tables, "zpid", "street_address", "img_src")
    assert photo_recall(fuzzy_address_matching(spark, large_tables), events) >= 0.95


def test_agent_listing_recall_against_photo_ground_truth(spark, large_tables):
    listings = read_table(spark, large_tables, "agent_listings").toArrow().to_pylist()
    assert photo_recall(agent_listing_matches(spark, large_tables), listings) >= 0.9


def metres_between(origin: dict, destination: dict) -> float:
    lat1, lon1, lat2, lon2 = (
        math.radians(home[axis])
        for home in (origin, destination)
        for axis in ("latitude", "longitude")
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    half_chord = math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)
    return 2 * EARTH_RADIUS_METRES * math.asin(half_chord)


def test_nearest_comparables_match_brute_force_at_any_density(spark, monkeypatch):
    monkeypatch.setattr(comparables, "_HOMES_PER_PART", 7)
    rng = random.Random(5)
    # (lat, lon, spread): a single point, a block, a town, a rural area, the date line and the pole.
    areas = [(34, -118, 0), (34, -118, 1e-4), (34, -118, 0.01), (34, -118, 0.2)]
    areas += [(0, 180, 0.01), (89.99, 0, 0.009)]
    homes = [
        {
            "zpid": str(rng.getrandbits(40)),
            "home_type": "CONDO",
            "bedrooms": rng.choice((1, 1, 2)),
            "price": 5e5,
            "latitude": lat + rng.uniform(-spread, spread),
            "longitude": (lon + rng.uniform(-spread, spread) + 180) % 360 - 180.0,
        }
        for lat, lon, spread in areas * 80
    ]

    def find_nearest_brute_force(home: dict) -> list[tuple]:
        candidates = (
            h for h in homes if h is not home and h["bedrooms"] == home["bedrooms"]
        )
        ranked = sorted(
            (metres_between(home, other), other["zpid"]) for other in candidates
        )[:5]
        return [
            (home["zpid"], rank, zpid)
            for rank, (distance, zpid) in enumerate(ranked, 1)
            if distance <= 2000
        ]

    result_df = comparables.find_nearest_comparables(
        make_df(spark, "listing_events", homes)
    )
    expected = [match for home in homes for match in find_nearest_brute_force(home)]
    assert_rows(result_df.select("zpid", "place", "comparable_zpid"), expected)


def condo(
    zpid: str | None, latitude: float | None, longitude: float = 0.0, **overrides
) -> dict:
    defaults = {"home_type": "CONDO", "bedrooms": 1, "price": 5e5}
    return {
        "zpid": zpid,
        "latitude": latitude,
        "longitude": longitude,
        **defaults,
        **overrides,
    }


def test_comparables_handle_colocated_duplicate_and_invalid_rows(spark):
    colocated = [
        condo(zpid, -0.0 if n % 2 else 0.0) for n, zpid in enumerate("abcdefgh")
    ]
    duplicates = [condo("i", 10.0), condo("i", 10.0), condo("j", 10.001)]
    reused_zpid = [
        condo("k", 20.0),
        condo("l", 20.001),
        condo("k", 30.0),
        condo("m", 30.001),
    ]
    null_zpid = [condo("n", 40.0), condo(None, 40.001), condo("o", 40.003)]
    invalid = [
        condo("p", None),
        condo("q", 0.0, bedrooms=None),
        condo("r", 0.0, price=math.nan),
    ]
    homes_df = make_df(
        spark,
        "listing_events",
        colocated + duplicates + reused_zpid + null_zpid + invalid,
    )
    nearest = [("a", "bc"), ("b", "ac"), *((zpid, "ab") for zpid in "cdefgh")]
    nearest += [("i", "j"), ("i", "j"), ("j", "ii"), ("n", "o"), ("o", "n")]
    nearest += [("k", "l"), ("l", "k"), ("k", "m"), ("m", "k")]
    expected = [
        (zpid, *match)
        for zpid, neighbours in nearest
        for match in enumerate(neighbours, 1)
    ]
    result_df = comparables.find_nearest_comparables(homes_df, count=2)
    assert_rows(result_df.select("zpid", "place", "comparable_zpid"), expected)


def test_shuffle_size_is_bounded_for_distinct_locations(spark):
    rng = random.Random(5)
    homes = [
        condo(str(n), rng.uniform(34, 34.1), rng.uniform(8, 8.1)) for n in range(5_000)
    ]
    with counted_work(spark) as metrics:
        rows = comparables.find_nearest_comparables(
            make_df(spark, "listing_events", homes)
        ).collect()
    assert len(rows) == 5 * len(homes)
    assert 0 < metrics["bytes_shuffled"] < 500 * len(homes)
