"""Incrementally maintained tables and the restart-safe delivery ingest.

Stored state lives in versioned folders (see :mod:`citysift.sinks.files`): a
run writes a new snapshot and readers only ever see complete snapshots, so a
run stopped midway leaves the table as it was and can simply be started
again.  Nothing already stored is modified or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.operators import (
    bin_summaries,
    dedup_max,
    deliveries,
    exclude_deliveries,
    finish_histogram,
    only_deliveries,
    sort_bins,
)
from citysift.plans.cities import DEDUP_KEYS, clean_population_of
from citysift.plans.sql_common import CITY_RECORDS_CTE
from citysift.session import fresh_work_dir
from citysift.sinks import (
    complete_version,
    complete_versions,
    delete_made_path,
    list_names,
    new_version_folder,
    read_table,
    touch,
    write_table,
)
from citysift.sinks.max_table import compact_max_table, next_change_set, read_max_table, write_change_set
from citysift.sources import city_lines, city_records, valid_cities
from citysift.functions import check_steps

DELIVERY_SCHEMA = "file_name string, arrived_at timestamp"
HISTORY_SCHEMA = "city string, latitude string, longitude string, arrived_at timestamp, population int"
# Summary columns of a stored histogram.
SUMMARY_COLUMNS = ("bin", "count", "min", "max", "sum")


def default_cutoff(lines: DataFrame) -> dt.datetime:
    """Midpoint between the first and the last arrival (one small aggregate)."""
    row = lines.agg(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi")).first()
    if row["lo"] is None:
        raise ValueError("the line table is empty")
    return row["lo"] + (row["hi"] - row["lo"]) / 2


def _until(cutoff) -> F.Column:
    """Arrived by ``cutoff``; lines without an arrival time count as early ones."""
    return (F.col("arrived_at") <= F.lit(cutoff).cast("timestamp")) | F.col("arrived_at").isNull()


def _after(cutoff) -> F.Column:
    return F.col("arrived_at") > F.lit(cutoff).cast("timestamp")


# new deliveries ---------------------------------------------------------------
#
# Every stored table keeps a ledger of the deliveries merged into it, so a run
# takes exactly those that are not in it, whatever the cutoffs of earlier runs.


def committed_loads(spark: SparkSession, root: str) -> list[str]:
    return list_names(spark, f"{root}/_commits")


def loaded_deliveries(spark: SparkSession, root: str) -> DataFrame | None:
    """The ledger of the table at ``root``, or None before its first commit."""
    loads = committed_loads(spark, root)
    if not loads:
        return None
    return spark.read.schema(DELIVERY_SCHEMA).parquet(*[f"{root}/deliveries/load={load}" for load in loads])


def take_new_deliveries(lines: DataFrame, done: DataFrame | None, listed: str) -> DataFrame | None:
    """Lists the deliveries of ``lines`` that are not in ``done`` at the path ``listed`` and returns their rows.

    Rows are chosen by the written list, and the range of its arrival times
    reaches the scan, so earlier deliveries are not read again.  When nothing is
    new the list is removed and None returned; but a first load (``done`` is
    None) may be empty.
    """
    spark = lines.sparkSession
    found = deliveries(lines)
    write_table(found if done is None else exclude_deliveries(found, done), listed)
    taken = read_table(spark, listed, schema=DELIVERY_SCHEMA)
    micros = F.unix_micros("arrived_at")
    span = taken.agg(
        F.count("*").alias("n"), F.count("arrived_at").alias("dated"), F.min(micros).alias("first"), F.max(micros).alias("last")
    ).first()
    if not span["n"] and done is not None:
        delete_made_path(spark, listed)
        return None
    if span["n"] and span["dated"] == span["n"]:
        first, last = (F.timestamp_micros(F.lit(span[edge])) for edge in ("first", "last"))
        lines = lines.filter(F.col("arrived_at").between(first, last))
    return only_deliveries(lines, taken)


def _new_load_id() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


# clean table ----------------------------------------------------------------
#
# The clean table is a table of per-key maxima (see citysift.sinks.max_table).
# Each run stores the maxima of the deliveries it took as the next change set
# and then enters them in the ledger.  A run that stops in between is repeated
# in full by the next one, which changes no maximum.


def _merge_into_clean_table(lines: DataFrame, store: str) -> str | None:
    spark = lines.sparkSession
    load_id = _new_load_id()
    rows = take_new_deliveries(lines, loaded_deliveries(spark, store), f"{store}/deliveries/load={load_id}")
    if rows is None:
        return None
    written = write_change_set(clean_population_of(rows), store, next_change_set(spark, store))
    touch(spark, f"{store}/_commits/{load_id}")
    return written


def build_clean_table(lines: DataFrame, store: str, cutoff) -> str | None:
    """Run one: merges the deliveries that arrived by ``cutoff`` and are not in the table yet."""
    return _merge_into_clean_table(lines.filter(_until(cutoff)), store)


def upsert_clean_table(lines: DataFrame, store: str, cutoff) -> str | None:
    """Run two: merges the deliveries that arrived after ``cutoff`` and are not in the table yet.

    Only rows of those deliveries are read, and only their per-key maxima are
    written: a stored key keeps the larger population and a new key is added
    when the table is read.  Returns None when nothing was new.
    """
    return _merge_into_clean_table(lines.filter(_after(cutoff)), store)


def read_clean_table(spark: SparkSession, store: str) -> DataFrame:
    table = read_max_table(spark, store, DEDUP_KEYS, "population", floor=0)
    if table is None:
        raise RuntimeError(f"no stored clean table in {store}")
    return table


def compact_clean_table(spark: SparkSession, store: str) -> str | None:
    """Folds the stored change sets into one base table."""
    return compact_max_table(spark, store, DEDUP_KEYS, "population")


def incremental_clean_population_merge(
    spark: SparkSession, tables: str, cutoff=None, store: str | None = None
) -> DataFrame:
    """Builds the clean table from rows landed by ``cutoff``, then upserts the later rows.

    ``cutoff`` defaults to the midpoint of the arrival times; ``store``
    defaults to a fresh folder under the checkpoint folder.  The result equals
    the clean table over all rows, whatever the cutoff, also when the store
    holds the result of earlier runs.
    """
    lines = city_lines(spark, tables)
    cutoff = cutoff if cutoff is not None else default_cutoff(lines)
    store = store or fresh_work_dir(spark, "clean-city-population")
    build_clean_table(lines, store, cutoff)
    upsert_clean_table(lines, store, cutoff)
    return read_clean_table(spark, store)


# histogram summaries ---------------------------------------------------------


def _histogram_snapshot(spark: SparkSession, store: str):
    """(version, bins, merged deliveries) of the latest complete snapshot, or None.

    Each snapshot holds the full bin summaries (a few hundred rows at most)
    but only the deliveries that its own run merged; the ledger of merged
    deliveries is the union over all complete snapshots, so a run never
    rewrites the deliveries merged before it.
    """
    versions = complete_versions(spark, store)
    if not versions:
        return None
    version, folder = versions[-1]
    ledger = spark.read.schema(DELIVERY_SCHEMA).parquet(*[f"{path}/deliveries" for _, path in versions])
    return version, read_table(spark, f"{folder}/bins"), ledger


def _merge_into_histogram(lines: DataFrame, store: str, steps: int) -> str | None:
    """Adds the bins of deliveries not merged yet to the latest snapshot.

    Counts and sums add, min and max combine.  The new summaries and the
    deliveries this run merged become visible together, so a repeated or
    restarted run counts nothing twice.  Returns None when nothing was new.
    """
    check_steps(steps)
    spark = lines.sparkSession
    version, bins, merged = _histogram_snapshot(spark, store) or (0, None, None)
    if bins is not None:
        stored_steps = {r["steps"] for r in bins.select("steps").distinct().collect()}
        if stored_steps - {steps}:
            raise ValueError(f"stored summaries use steps {sorted(stored_steps)}, not {steps}")
    folder = new_version_folder(store, version + 1)
    rows = take_new_deliveries(lines, merged, f"{folder}/deliveries")
    if rows is None:
        delete_made_path(spark, folder)
        return None
    found = bin_summaries(valid_cities(rows, header=False), "population", steps).select(*SUMMARY_COLUMNS)
    if bins is not None:
        found = bins.select(*SUMMARY_COLUMNS).unionByName(found)
    combined = found.groupBy("bin").agg(
        F.sum("count").cast("long").alias("count"),
        F.min("min").cast("long").alias("min"),
        F.max("max").cast("long").alias("max"),
        F.sum("sum").cast("long").alias("sum"),
    )
    write_table(combined.withColumn("steps", F.lit(steps)), f"{folder}/bins")
    return complete_version(spark, folder)


def build_histogram_store(lines: DataFrame, store: str, cutoff, steps: int = 10) -> str | None:
    """Run one: merges the deliveries that arrived by ``cutoff`` and are not in the store yet."""
    return _merge_into_histogram(lines.filter(_until(cutoff)), store, steps)


def fold_into_histogram_store(lines: DataFrame, store: str, cutoff, steps: int = 10) -> str | None:
    """Run two: merges the deliveries that arrived after ``cutoff`` and are not in the store yet."""
    return _merge_into_histogram(lines.filter(_after(cutoff)), store, steps)


def read_histogram_store(spark: SparkSession, store: str, steps: int = 10) -> DataFrame:
    snap = _histogram_snapshot(spark, store)
    if snap is None:
        raise RuntimeError(f"no stored histogram in {store}")
    return sort_bins(finish_histogram(snap[1].select(*SUMMARY_COLUMNS), steps))


def incremental_histogram_merge(
    spark: SparkSession, tables: str, cutoff=None, steps: int = 10, store: str | None = None
) -> DataFrame:
    """Stores bin summaries of rows landed by ``cutoff``, folds in the rest, returns the histogram.

    Equal to the histogram over all rows, whatever the cutoff, also when the
    store holds the result of earlier runs.
    """
    check_steps(steps)
    lines = city_lines(spark, tables)
    cutoff = cutoff if cutoff is not None else default_cutoff(lines)
    store = store or fresh_work_dir(spark, "population-histogram")
    build_histogram_store(lines, store, cutoff, steps)
    fold_into_histogram_store(lines, store, cutoff, steps)
    return read_histogram_store(spark, store, steps)


# ingest ----------------------------------------------------------------------
#
# Layout of an ingested table at ``root``:
#   rows/load=<id>/arrival_date=<date>/part-*.parquet   the typed rows of each load
#   deliveries/load=<id>/part-*.parquet                  the deliveries each load took
#   _commits/<id>                                        created once both are written
# A load is part of the table only when its commit marker exists.

INGESTED_COLUMNS = (
    "line_id",
    "file_name",
    "arrived_at",
    "country",
    "city",
    "accent_city",
    "region",
    "population_raw",
    "latitude",
    "longitude",
    "population",
)


INGESTED_SCHEMA = """
    line_id bigint, file_name string, arrived_at timestamp, country string, city string, accent_city string, region string,
    population_raw string, latitude string, longitude string, population int, load string, arrival_date date
"""


def read_ingested(spark: SparkSession, root: str) -> DataFrame | None:
    """The committed rows of an ingested table, or None before the first commit."""
    loads = committed_loads(spark, root)
    if not loads:
        return None
    rows = spark.read.schema(INGESTED_SCHEMA).option("basePath", f"{root}/rows").parquet(f"{root}/rows")
    return rows.filter(F.col("load").isin(loads)).select(*INGESTED_COLUMNS, "arrival_date")


def ingest_deliveries(lines: DataFrame, root: str) -> str | None:
    """Loads every delivery of ``lines`` not yet committed to the table at ``root``.

    Steps, under a new load id:

    1. the deliveries not yet committed are written as the load's delivery
       list; when there are none, nothing else happens;
    2. exactly the rows of the listed deliveries are typed (header dropped,
       positional fields, strict population) and written partitioned by
       arrival date, after a shuffle that gives each date few files;
    3. the commit marker is created; only then is the load part of the table.

    A delivery that lands while the run is going is either fully in this load
    or left for the next one.  A run that stops before its commit leaves nothing
    visible, and the next run loads those deliveries again under a new id.
    Returns the load id, or None when nothing was new.
    """
    spark = lines.sparkSession
    load_id = _new_load_id()
    chosen = take_new_deliveries(lines, loaded_deliveries(spark, root), f"{root}/deliveries/load={load_id}")
    if chosen is None:
        return None
    typed = city_records(chosen).select(*INGESTED_COLUMNS).withColumn("arrival_date", F.to_date("arrived_at"))
    write_table(typed.hint("rebalance", "arrival_date"), f"{root}/rows/load={load_id}", partition_by=["arrival_date"])
    touch(spark, f"{root}/_commits/{load_id}")
    return load_id


def ingest_new_city_deliveries(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Loads new city deliveries into the typed table at ``root`` and returns the whole table.

    ``root`` defaults to a fresh folder under the checkpoint folder.  Running
    again with the same root loads only deliveries that arrived since.
    """
    root = root or fresh_work_dir(spark, "ingested-city-lines")
    ingest_deliveries(city_lines(spark, tables), root)
    return read_ingested(spark, root).select(*INGESTED_COLUMNS)


INGESTED_CITY_LINES_SQL = f"""
WITH {CITY_RECORDS_CTE}
SELECT line_id, file_name, arrived_at, country, city, accent_city, region, population_raw, latitude, longitude, population
FROM city_records WHERE byte_offset <> 0
"""


# clean table over time --------------------------------------------------------
#
# A snapshot holds the maxima of the deliveries it took per key and arrival, so
# the table as of any time follows from the stored rows that had arrived by then.


def store_clean_history(lines: DataFrame, store: str) -> str | None:
    """Adds a snapshot of the deliveries of ``lines`` that are not in the store yet; earlier ones stay as they are."""
    spark = lines.sparkSession
    load_id = _new_load_id()
    rows = take_new_deliveries(lines, loaded_deliveries(spark, store), f"{store}/deliveries/load={load_id}")
    if rows is None:
        return None
    arrived = dedup_max(valid_cities(rows), (*DEDUP_KEYS, "arrived_at"), "population")
    written = write_change_set(arrived, store, next_change_set(spark, store))
    touch(spark, f"{store}/_commits/{load_id}")
    return written


def read_clean_history(spark: SparkSession, store: str, as_of) -> DataFrame:
    """The clean table as it stood at ``as_of``; the time bound reaches the scan of the snapshots."""
    snapshots = [path for _, path in complete_versions(spark, f"{store}/changes")]
    arrived = spark.read.schema(HISTORY_SCHEMA).parquet(*snapshots).filter(F.col("arrived_at") <= F.lit(as_of).cast("timestamp"))
    return dedup_max(arrived, DEDUP_KEYS, "population")


def clean_city_population_as_of(spark: SparkSession, tables: str, as_of=None, store: str | None = None) -> DataFrame:
    """The clean table over the deliveries landed by ``as_of``, from stored snapshots.

    New deliveries are stored first.  ``as_of`` defaults to the midpoint of the
    first and the last arrival, rounded down to the microsecond; ``store`` to a
    fresh folder under the checkpoint folder.
    """
    lines = city_lines(spark, tables)
    store = store or fresh_work_dir(spark, "clean-city-history")
    store_clean_history(lines, store)
    if as_of is None:
        micros = F.unix_micros("arrived_at")
        first, last = lines.agg(F.min(micros), F.max(micros)).first()
        as_of = F.timestamp_micros(F.lit(((first or 0) + (last or 0)) // 2))
    return read_clean_history(spark, store, as_of)


CLEAN_CITY_POPULATION_AS_OF_SQL = f"""
WITH {CITY_RECORDS_CTE}, middle AS (
  SELECT make_timestamp((epoch_us(min(arrived_at)) + epoch_us(max(arrived_at))) // 2) AS as_of FROM city_records
)
SELECT city, latitude, longitude, CAST(greatest(max(population), 0) AS INTEGER) AS population
FROM valid_cities, middle WHERE arrived_at <= as_of GROUP BY city, latitude, longitude
"""
