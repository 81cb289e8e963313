"""Column expressions: splitting, strict parsing, bins, formatting and randomness."""

from __future__ import annotations

from pyspark.sql import functions as F

from citysift.functions import (
    ZERO_BIN,
    bin_lower_bound,
    format_point,
    log_bin,
    parse_int32,
    plain_decimal,
    split_fields,
    uniform,
)


def test_split_drops_trailing_empty_tokens_only(spark):
    cases = {
        "a,b,,": ["a", "b"],
        "a,,b": ["a", "", "b"],
        "a,b,,\r": ["a", "b", "", "\r"],
        '"East, Upper",x': ['"East', ' Upper"', "x"],
        "": [""],
        ",,,": [""],
        " a , b ": [" a ", " b "],
    }
    df = spark.createDataFrame([(k,) for k in cases], ["v"])
    got = {r["v"]: list(r["t"]) for r in df.select("v", split_fields("v").alias("t")).collect()}
    assert got == cases


def test_parse_int32_is_strict(spark):
    cases = {
        "12": 12,
        "+2": 2,
        "-5": -5,
        "007": 7,
        "2147483647": 2147483647,
        "-2147483648": -2147483648,
        "2147483648": None,
        " 12": None,
        "12 ": None,
        "12.0": None,
        "1.2e+04": None,
        "n/a": None,
        "": None,
        "+": None,
        "１２": None,  # full-width digits
        "NaN": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], ["t"])
    got = {r["t"]: r["p"] for r in df.select("t", parse_int32("t").alias("p")).collect()}
    assert got == cases


def test_log_bins_and_lower_bounds(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, 2, 50, 999, 1000, 1200, -5, 2147483647)], "v int")
    rows = df.select("v", log_bin("v", 10).alias("b")).withColumn("lb", bin_lower_bound("b", 10)).collect()
    got = {r["v"]: (r["b"], r["lb"]) for r in rows}
    assert got[0] == (ZERO_BIN, 0)
    assert got[1] == (0, 1)
    assert got[2] == (3, 1)  # bins 0 and 3 share the label 1
    assert got[50] == (16, 39)
    assert got[999] == (29, 794)
    assert got[1000] == (30, 1000)
    assert got[1200] == (30, 1000)
    assert got[-5] == (0, 1)
    assert got[2147483647][0] == 93


def test_log_bins_other_steps(spark):
    df = spark.createDataFrame([(v,) for v in (1, 10, 99, 100, 12345)], "v int")
    one = {r["v"]: r["b"] for r in df.select("v", log_bin("v", 1).alias("b")).collect()}
    assert one == {1: 0, 10: 1, 99: 1, 100: 2, 12345: 4}
    hundred = {r["v"]: r["b"] for r in df.select("v", log_bin("v", 100).alias("b")).collect()}
    assert hundred[100] == 200 and hundred[12345] == 409


def test_plain_decimal_round_trips(spark):
    values = [0.0, 1.0, 0.5, 1e-5, 1.1102230246251565e-16, 0.123456789012345678, 0.999999999999, 2.5e-4]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", plain_decimal("x").alias("s"), format_point("x", "x").alias("p")).collect():
        assert "E" not in r["s"] and "e" not in r["s"]
        assert float(r["s"]) == r["x"]
        assert r["p"] == f"({r['s']},{r['s']})"


def test_uniform_is_reproducible_and_in_range(spark):
    a = spark.range(0, 20000, 1, 1).select("id", uniform(7, 0, "id").alias("u"))
    b = spark.range(0, 20000, 1, 13).select("id", uniform(7, 0, "id").alias("u"))
    ra = {r["id"]: r["u"] for r in a.collect()}
    rb = {r["id"]: r["u"] for r in b.collect()}
    assert ra == rb
    assert all(0.0 <= u < 1.0 for u in ra.values())
    mean = sum(ra.values()) / len(ra)
    assert abs(mean - 0.5) < 0.01
    other = spark.range(0, 20000).select(uniform(8, 0, "id").alias("u")).agg(F.sum("u")).first()[0]
    assert other != sum(ra.values())
