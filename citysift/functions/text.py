"""Column expressions over raw delimited lines.

Landed files are comma separated without any quoting: a quote is an ordinary
character, so ``"East, Upper"`` splits into ``"East`` and `` Upper"``.  Trailing
empty tokens are dropped (``a,b,,`` has two tokens) and nothing is trimmed, so
spaces and a final carriage return stay inside their token.  An empty line, or a
line of commas only, has a single empty token.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field positions (0-based) of a city line:
# country, city, accent_city, region, population, latitude, longitude.
CITY_FIELDS = (
    "country",
    "city",
    "accent_city",
    "region",
    "population_raw",
    "latitude",
    "longitude",
)

# Field positions (0-based) of a region lookup line: country, region, region_name.
REGION_FIELDS = ("country", "region", "region_name")

# The header line that most city files start with.
CITY_HEADER = "Country,City,AccentCity,Region,Population,Latitude,Longitude"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Tokens of a line: split on every comma after removing trailing commas.

    Removing the trailing commas first gives the same tokens as a split that
    drops trailing empty strings, and keeps a ``\\r`` at the end of the line in
    the last token.
    """
    return F.split(F.rtrim(_col(line), F.lit(",")), ",", -1)


def field(tokens: Column | str, position: int) -> Column:
    """Token at a 0-based position, or null when the line is shorter."""
    return F.get(_col(tokens), position)


def lower_key(text: Column | str) -> Column:
    """Lower-cases a join key component (full Unicode)."""
    return F.lower(_col(text))


def composite_key(country: Column | str, region: Column | str) -> Column:
    """``country,region`` with the country lower-cased and the region kept as written."""
    return F.concat_ws(",", lower_key(country), _col(region))


def without_final_cr(line: Column | str) -> Column:
    """The line without one final carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def plain_decimal(x: Column | str) -> Column:
    """Shortest round-tripping text of a double, without exponent notation.

    Spark prints small doubles as ``1.0E-5``; for those the value is re-read as
    a wide decimal (exact, since the shortest text has at most 17 significant
    digits) and printed plainly with trailing zeros removed.  Values of 10 or
    more keep Spark's own text, which is already plain up to 10^7.
    """
    text = _col(x).cast("string")
    wide = text.try_cast("decimal(38,37)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(wide, r"0+\z", ""), r"\.\z", ".0")
    return F.when(text.contains("E") & wide.isNotNull(), plain).otherwise(text)


def format_point(x: Column | str, y: Column | str) -> Column:
    """``(x,y)`` with both coordinates in plain decimal."""
    return F.concat(F.lit("("), plain_decimal(x), F.lit(","), plain_decimal(y), F.lit(")"))
