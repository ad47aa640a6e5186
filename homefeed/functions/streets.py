"""Street address parsing and normalisation, so that spelling variants compare as equal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Postal service abbreviations for street types and directions.
_STREET_TYPES = {
    "avenue": "ave",
    "bend": "bnd",
    "boulevard": "blvd",
    "circle": "cir",
    "court": "ct",
    "drive": "dr",
    "highway": "hwy",
    "lane": "ln",
    "loop": "loop",
    "parkway": "pkwy",
    "place": "pl",
    "road": "rd",
    "row": "row",
    "square": "sq",
    "street": "st",
    "terrace": "ter",
    "trail": "trl",
    "walk": "walk",
}
_DIRECTIONS = {"north": "n", "east": "e", "south": "s", "west": "w"}
_UNIT_SUFFIX_PATTERN = r"(?:\A| )(?:(?:apartment|apt|suite|ste|unit|#) #?|#)([^ ]+)\z"
_HOUSE_NUMBER_PATTERN = r"\A([0-9]+[a-z]?)(?: |\z)"


def with_address_parts(listings: DataFrame) -> DataFrame:
    """Add `number`, `direction`, `name` and `street_type`, and strip any prefix from `unit`.

    Case, periods and commas are ignored. Missing parts are null, except `number` and `name`, which
    are empty. The `unit` column takes precedence over a unit suffix in the street address. A street
    type or direction is extracted only if at least one word remains for the name.
    """
    address = _normalise_text(F.col("street_address"))
    tokens = F.col("_rest")
    column_unit = F.regexp_extract(
        _normalise_text(F.col("unit")), r"#?([^ #][^ ]*)\z", 1
    )
    address_unit = F.regexp_extract(address, _UNIT_SUFFIX_PATTERN, 1)
    without_unit = F.regexp_replace(address, _UNIT_SUFFIX_PATTERN, "")
    parsed = listings.withColumns(
        {
            "unit": F.coalesce(
                F.nullif(column_unit, F.lit("")), F.nullif(address_unit, F.lit(""))
            ),
            "number": F.regexp_extract(without_unit, _HOUSE_NUMBER_PATTERN, 1),
            "_rest": F.split(
                F.regexp_replace(without_unit, _HOUSE_NUMBER_PATTERN, ""), " "
            ),
        }
    )
    for part, abbreviations, pos in (
        ("street_type", _STREET_TYPES, -1),
        ("direction", _DIRECTIONS, 1),
    ):
        matched = F.when(
            F.size(tokens) > 1, _abbreviate(F.element_at(tokens, pos), abbreviations)
        )
        remaining_tokens = F.slice(tokens, 2 if pos == 1 else 1, F.size(tokens) - 1)
        parsed = parsed.withColumn(part, matched).withColumn(
            "_rest", F.when(F.col(part).isNull(), tokens).otherwise(remaining_tokens)
        )
    return parsed.withColumn("name", F.array_join(tokens, " ")).drop("_rest")


def _normalise_text(text: Column) -> Column:
    cleaned = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[.,]", "")
    return F.trim(F.regexp_replace(cleaned, r"\s+", " "))


def _abbreviate(word: Column, abbreviations: dict[str, str]) -> Column:
    mapping = {**abbreviations, **{abbr: abbr for abbr in abbreviations.values()}}
    lookup = F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair))
    return F.try_element_at(lookup, word)


def fuzzy_match_keys(name: Column) -> Column:
    """Return blocking keys: hashes of the name and of each single-character deletion.

    Names that differ by one deletion, substitution or transposition share a key, and key storage is
    linear in the name length. Digits are never deleted, so 4th St and 5th St do not match.
    """

    def hash_deletion(pos: Column) -> Column:
        variant = F.concat(F.left(name, pos - 1), F.substr(name, pos + 1))
        is_digit = F.substr(name, pos, F.lit(1)).rlike(r"\d")
        return F.xxhash64(F.when(is_digit, name).otherwise(variant))

    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length(name) + 1), hash_deletion)
    )
