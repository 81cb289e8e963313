"""Streaming jobs: landed tables read as streams of files, with checkpointed progress.

Every job takes a checkpoint folder (progress and aggregation state) and an
output folder.  Runs use the available-now trigger: each run consumes what
has landed since the previous run, in micro-batches, then stops; a scheduler
simply starts the job again.  After a stop or a crash the next run resumes
from the checkpoint, so no row is lost or counted twice:

* aggregates (histogram, counters, pi) keep their state in Spark's state
  store and publish the full, small result of each micro-batch as a snapshot
  named by the batch id; a replayed batch finds its snapshot and skips it;
* the clean table keeps no state: each micro-batch writes its per-key maxima
  as a change set, and reads take the per-key maximum over a compacted base
  and the later change sets;
* the region labelling appends through Spark's file sink, whose commit log
  makes each batch's files visible exactly once.

Batches are numbered by the checkpoint, so an output belongs to one checkpoint.
Both carry a common marker, and a job refuses a pair without one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.functions import check_steps
from citysift.operators import (
    bin_summaries,
    broadcast_if_bounded,
    dedup_max,
    estimate_pi,
    finish_histogram,
    latest_lookup,
    profile_counters,
    sort_bins,
)
from citysift.plans.cities import DEDUP_KEYS
from citysift.session import fresh_work_dir
from citysift.sinks import has_version, list_names, publish_version, read_current, touch
from citysift.sinks.max_table import (
    compact_max_table,
    pending_change_sets,
    read_max_table,
    write_change_set,
)
from citysift.sources import CITY_LINES, POINT_SAMPLES, city_records, region_lines, stream_table, usable_regions


def _locations(spark: SparkSession, name: str, checkpoint: str | None, output: str | None) -> tuple[str, str]:
    base = None if checkpoint and output else fresh_work_dir(spark, name)
    return checkpoint or f"{base}/checkpoint", output or f"{base}/output"


#: Folder of the marker that an output and its checkpoint share.
MARKER = "_stream"


def _claim(spark: SparkSession, checkpoint: str, output: str, settings: str = "") -> None:
    """Ties an unused output to an unused checkpoint, or checks that the two belong together.

    ``settings`` are what must not change between runs, such as ``steps=10``.
    """
    kind = f"stream-{settings}" if settings else "stream"
    shared = set(list_names(spark, f"{checkpoint}/{MARKER}")) & set(list_names(spark, f"{output}/{MARKER}"))
    if shared:
        if any(name.partition(".")[0] != kind for name in shared):
            raise ValueError(f"{output} was written with other settings than {settings}: {sorted(shared)}")
        return
    if "offsets" in list_names(spark, checkpoint) or set(list_names(spark, output)) - {MARKER}:
        raise ValueError(f"{output} was not written from {checkpoint}; batches would be skipped or lost")
    name = f"{kind}.{uuid.uuid4().hex}"
    for folder in (checkpoint, output):
        touch(spark, f"{folder}/{MARKER}/{name}")


def _drain(batch: DataFrame) -> None:
    """Runs a replayed batch to completion without writing it anywhere.

    A stateful batch commits its state-store updates only when every
    partition is processed, so a replay whose output is already published is
    still executed, into Spark's no-op sink.
    """
    batch.write.format("noop").mode("overwrite").save()


def _snapshot_writer(output: str):
    """foreachBatch function publishing each batch's result as snapshot ``batch_id``, once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if has_version(spark, output, batch_id):
            _drain(batch)
            return
        publish_version(batch, output, batch_id)

    return write


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _latest(spark: SparkSession, output: str) -> DataFrame:
    df = read_current(spark, output)
    if df is None:
        raise RuntimeError(f"the stream produced no result in {output}")
    return df


# aggregates ---------------------------------------------------------------------


def run_population_histogram_stream(
    spark: SparkSession, tables: str, checkpoint: str, output: str, steps: int = 10, max_files_per_trigger: int | None = None
) -> None:
    """Consumes newly landed city lines and publishes the updated bin summaries."""
    check_steps(steps)
    _claim(spark, checkpoint, output, f"steps={steps}")
    lines = stream_table(spark, tables, CITY_LINES, max_files_per_trigger)
    bins = bin_summaries(city_records(lines, header=False).filter(
        (F.col("n_tokens") >= 7) & F.col("population").isNotNull()), "population", steps)
    writer = bins.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(output))
    _run(writer, checkpoint)


def stream_population_histogram(
    spark: SparkSession,
    tables: str,
    steps: int = 10,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The log-scale histogram kept current over streamed city lines."""
    checkpoint, output = _locations(spark, "population-histogram-stream", checkpoint, output)
    run_population_histogram_stream(spark, tables, checkpoint, output, steps, max_files_per_trigger)
    return sort_bins(finish_histogram(_latest(spark, output), steps))


def run_histogram_by_country_stream(
    spark: SparkSession, tables: str, checkpoint: str, output: str, steps: int = 10, max_files_per_trigger: int | None = None
) -> None:
    """Consumes newly landed city lines and publishes the updated per-country bin summaries.

    State and snapshots hold one row per (country, bin), bounded by the
    number of countries times the number of bins, not by the lines.
    """
    check_steps(steps)
    _claim(spark, checkpoint, output, f"steps={steps}")
    lines = stream_table(spark, tables, CITY_LINES, max_files_per_trigger)
    valid = city_records(lines).filter((F.col("n_tokens") >= 7) & F.col("population").isNotNull())
    bins = bin_summaries(valid.select(F.col("country_key").alias("country"), "population"), "population", steps, keys=["country"])
    _run(bins.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(output)), checkpoint)


def stream_histogram_by_country(
    spark: SparkSession,
    tables: str,
    steps: int = 10,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The per-country log-scale histogram kept current over streamed city lines (header lines dropped)."""
    checkpoint, output = _locations(spark, "histogram-by-country-stream", checkpoint, output)
    run_histogram_by_country_stream(spark, tables, checkpoint, output, steps, max_files_per_trigger)
    return finish_histogram(_latest(spark, output), steps, keys=["country"], with_sum=True)


def run_city_profile_stream(
    spark: SparkSession, tables: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None
) -> None:
    _claim(spark, checkpoint, output)
    lines = stream_table(spark, tables, CITY_LINES, max_files_per_trigger)
    counters = profile_counters(city_records(lines))
    _run(counters.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(output)), checkpoint)


def stream_city_profile_counters(
    spark: SparkSession,
    tables: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running n_lines, n_given and sum_values over streamed city lines."""
    checkpoint, output = _locations(spark, "city-profile-stream", checkpoint, output)
    run_city_profile_stream(spark, tables, checkpoint, output, max_files_per_trigger)
    return _latest(spark, output).select("n_lines", "n_given", "sum_values")


def run_estimate_pi_stream(
    spark: SparkSession, tables: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None
) -> None:
    _claim(spark, checkpoint, output)
    points = stream_table(spark, tables, POINT_SAMPLES, max_files_per_trigger)
    counts = estimate_pi(points).select("n_in", "n_out")
    _run(counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(output)), checkpoint)


def stream_estimate_pi(
    spark: SparkSession,
    tables: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running inside/outside counts and the pi estimate over streamed points."""
    checkpoint, output = _locations(spark, "estimate-pi-stream", checkpoint, output)
    run_estimate_pi_stream(spark, tables, checkpoint, output, max_files_per_trigger)
    counts = _latest(spark, output)
    total = F.col("n_in") + F.col("n_out")
    return counts.select(
        "n_in", "n_out", F.try_divide(F.col("n_in").cast("double") * F.lit(4.0), total.cast("double")).alias("estimate")
    )


# clean table upserts ---------------------------------------------------------------
#
# The clean table kept by the stream is a table of per-key maxima (see
# citysift.sinks.max_table).  A micro-batch writes its own maxima as the change
# set named by its batch id, never the whole table, and keeps nothing in memory.


def run_clean_population_stream(
    spark: SparkSession, tables: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None
) -> None:
    """Writes the largest population per key of each micro-batch as a change set."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_change_set(dedup_max(batch, DEDUP_KEYS, "population", floor=None), output, batch_id)

    _claim(spark, checkpoint, output)
    lines = stream_table(spark, tables, CITY_LINES, max_files_per_trigger)
    valid = city_records(lines).filter((F.col("n_tokens") >= 7) & F.col("population").isNotNull())
    _run(valid.select(*DEDUP_KEYS, "population").writeStream.foreachBatch(write), checkpoint)


def read_clean_population_stream(spark: SparkSession, output: str) -> DataFrame:
    """The clean table kept by the stream: per key the largest population, floored at 0."""
    table = read_max_table(spark, output, DEDUP_KEYS, "population", floor=0)
    if table is None:
        raise RuntimeError(f"the stream produced no result in {output}")
    return table


def compact_clean_population_stream(spark: SparkSession, output: str) -> str | None:
    """Folds all change sets into a new base, so later reads scan one table plus fewer changes."""
    return compact_max_table(spark, output, DEDUP_KEYS, "population")


def stream_clean_population(
    spark: SparkSession,
    tables: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_after: int = 50,
) -> DataFrame:
    """The clean city table kept current over streamed city lines.

    After the run, the change sets are folded into a new base once more than
    ``compact_after`` of them have accumulated since the last one.
    """
    checkpoint, output = _locations(spark, "clean-population-stream", checkpoint, output)
    run_clean_population_stream(spark, tables, checkpoint, output, max_files_per_trigger)
    if pending_change_sets(spark, output) > compact_after:
        compact_clean_population_stream(spark, output)
    return read_clean_population_stream(spark, output)


# region labelling ------------------------------------------------------------------


def run_cities_with_region_stream(
    spark: SparkSession, tables: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None
) -> None:
    """Appends each micro-batch's labelled city lines to a Parquet file sink.

    The lookup is static, reduced to one row per key and broadcast after its
    size check; the streamed city lines are never shuffled.
    """
    _claim(spark, checkpoint, output)
    lookup = broadcast_if_bounded(latest_lookup(usable_regions(region_lines(spark, tables))))
    lines = stream_table(spark, tables, CITY_LINES, max_files_per_trigger)
    cities = city_records(lines).filter(F.col("n_tokens") >= 7)
    labelled = cities.join(lookup, ["country_key", "region"], "inner").select("line_id", "region_name", "city")
    writer = labelled.writeStream.outputMode("append").format("parquet").option("path", output)
    _run(writer, checkpoint)


def stream_cities_with_region(
    spark: SparkSession,
    tables: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """City lines labelled with their region name, appended as lines stream in."""
    checkpoint, output = _locations(spark, "cities-with-region-stream", checkpoint, output)
    run_cities_with_region_stream(spark, tables, checkpoint, output, max_files_per_trigger)
    return spark.read.parquet(output).select("line_id", "region_name", "city")
