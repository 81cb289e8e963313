"""Shared pieces of the DuckDB SQL restatements of the jobs, used by the tests.

The restatements express each job in plain SQL over the landed tables,
registered as views under their table names.  They share the positional
parsing below: split on every comma after removing trailing commas, fields
by position, and the strict 32-bit population parse.
"""

# Parsed city lines, header lines included (filter byte_offset <> 0 to drop them).
CITY_RECORDS_CTE = """
city_tokens AS (
  SELECT line_id, file_name, byte_offset, CAST(arrived_at AS TIMESTAMP) AS arrived_at, value,
         string_split(rtrim(value, ','), ',') AS t
  FROM city_file_lines
), city_records AS (
  SELECT line_id, file_name, byte_offset, arrived_at, value,
         CAST(len(t) AS INTEGER) AS n_tokens,
         t[1] AS country, t[2] AS city, t[3] AS accent_city, t[4] AS region,
         t[5] AS population_raw, t[6] AS latitude, t[7] AS longitude,
         CASE WHEN regexp_full_match(t[5], '[+-]?[0-9]+') THEN TRY_CAST(t[5] AS INTEGER) END AS population,
         lower(t[1]) AS country_key
  FROM city_tokens
), valid_cities AS (
  SELECT * FROM city_records
  WHERE byte_offset <> 0 AND n_tokens >= 7 AND population IS NOT NULL
)"""

# Parsed region lines with at least three tokens.
REGION_RECORDS_CTE = """
region_tokens AS (
  SELECT line_id, string_split(rtrim(value, ','), ',') AS t FROM region_file_lines
), usable_regions AS (
  SELECT line_id, t[1] AS country, lower(t[1]) AS country_key, t[2] AS region, t[3] AS region_name
  FROM region_tokens WHERE len(t) >= 3
), region_lookup AS (
  SELECT country_key, region, arg_max(region_name, line_id) AS region_name, count(*) AS n_lines
  FROM usable_regions GROUP BY country_key, region
)"""


def bin_sql(v: str, steps: int = 10) -> str:
    """SQL bin of a population column."""
    return (
        f"CAST(CASE WHEN {v} > 0 THEN floor(log10({v}) * {steps}) "
        f"WHEN {v} = 0 THEN -2147483648 ELSE 0 END AS INTEGER)"
    )


def lower_bound_sql(b: str, steps: int = 10) -> str:
    """SQL lower bound of a bin column."""
    return f"CAST(CASE WHEN {b} = -2147483648 THEN 0 ELSE floor(pow(10, {b} / {steps})) END AS INTEGER)"
