"""Positional parsing of landed city and region lines.

A landed line table has one row per text line (``line_id``, ``file_name``,
``byte_offset``, ``value``, ``arrived_at``).  These functions split ``value``
into named positional fields with built-in expressions; no schema is inferred
and nothing is trimmed or unquoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysift.functions import CITY_FIELDS, REGION_FIELDS, field, lower_key, parse_int32, split_fields, without_final_cr

# Fewest tokens of a complete city line and of a usable region line.
CITY_MIN_FIELDS = 7
REGION_MIN_FIELDS = 3


def skip_header(lines: DataFrame) -> DataFrame:
    """Drops the first line (byte offset 0) of every file delivery, whatever it holds.

    The filter is on a stored column, so it is pushed into the Parquet scan.
    """
    return lines.filter(F.col("byte_offset") != 0)


def with_tokens(df: DataFrame, *keep: str) -> DataFrame:
    """Selects ``keep`` plus ``tokens``, the split of ``value``, computed once per line.

    The split is the costly step of parsing.  Put in a plain projection, the
    optimizer would inline it into every filter and field that uses it and
    split each line several times; emitting it from a one-row generator makes
    it a column of its own that later filters and projections read.
    """
    return df.select(*keep, F.explode(F.array(split_fields("value"))).alias("tokens"))


def city_records(lines: DataFrame, header: bool = True) -> DataFrame:
    """City lines split into the seven positional fields.

    Adds ``n_tokens``, the seven text fields (null when the line is shorter),
    ``population`` (the strict 32-bit parse of ``population_raw``) and
    ``country_key`` (the country lower-cased, as joins and per-country reports
    use it).  ``header=True`` first drops byte offset 0 of each delivery.
    Unused columns are pruned by the optimizer, so callers pay only for the
    fields they select.
    """
    df = skip_header(lines) if header else lines
    keep = ("line_id", "file_name", "byte_offset", "arrived_at", "value")
    tokens = F.col("tokens")
    fields = [field(tokens, i).alias(name) for i, name in enumerate(CITY_FIELDS)]
    parsed = with_tokens(df, *keep).select(*keep, F.size(tokens).alias("n_tokens"), *fields)
    return parsed.withColumn("population", parse_int32("population_raw")).withColumn(
        "country_key", lower_key("country")
    )


def is_complete(min_fields: int = CITY_MIN_FIELDS) -> Column:
    """A parsed line with at least ``min_fields`` tokens."""
    return F.col("n_tokens") >= min_fields


def is_valid_city() -> Column:
    """At least seven tokens and a population that parses as a 32-bit integer."""
    return is_complete() & F.col("population").isNotNull()


def valid_cities(lines: DataFrame, header: bool = True) -> DataFrame:
    """Parsed city lines that are complete and carry a parsable population."""
    return city_records(lines, header).filter(is_valid_city())


def coordinate(token: str, limit: int) -> Column:
    """A coordinate token as a number of degrees, or null.

    Takes an optional sign, ASCII digits and optionally a point and digits, within
    ``limit`` of 0; a final carriage return is ignored.
    """
    text = without_final_cr(token)
    degrees = F.when(text.rlike(r"\A[+-]?[0-9]+([.][0-9]+)?\z"), text.cast("double"))
    return F.when(F.abs(degrees) <= limit, degrees + F.lit(0.0))  # -0 becomes 0


def city_places(lines: DataFrame, header: bool = True, any_population: bool = False) -> DataFrame:
    """One row per place: city, latitude and longitude as numbers, population.

    The population is the greatest one of the place's valid lines, or 0 if that is
    negative.  With ``any_population`` lines count whatever their population, and
    there is no such column.
    """
    lines = city_records(lines, header).where(is_complete() if any_population else is_valid_city())
    places = lines.select("city", coordinate("latitude", 90).alias("latitude"), coordinate("longitude", 180).alias("longitude"), "population")
    places = places.where("latitude is not null and longitude is not null").groupBy("city", "latitude", "longitude")
    if any_population:
        return places.agg(F.lit(1).alias("_")).drop("_")
    return places.agg(F.greatest(F.max("population"), F.lit(0)).alias("population"))


def region_records(lines: DataFrame) -> DataFrame:
    """Region lookup lines split into country, region and region_name.

    No line is a header.  ``country_key`` is the lower-cased country used as
    the join key; ``country`` stays as written.
    """
    keep = ("line_id", "file_name", "arrived_at")
    tokens = F.col("tokens")
    fields = [field(tokens, i).alias(name) for i, name in enumerate(REGION_FIELDS)]
    return (
        with_tokens(lines, *keep)
        .select(*keep, F.size(tokens).alias("n_tokens"), *fields)
        .withColumn("country_key", lower_key("country"))
    )


def usable_regions(lines: DataFrame) -> DataFrame:
    """Region lines with at least three tokens."""
    return region_records(lines).filter(is_complete(REGION_MIN_FIELDS))
