"""Streaming jobs: results equal the batch jobs, across restarts and replayed batches.

The landed city lines are split by arrival into three files.  A first run
sees two of them; the third lands and a second run, from the same
checkpoint, must add exactly its rows.  A replay is forced by removing the
last commit record of the checkpoint, as a crash after the sink wrote but
before the commit was recorded would leave it.
"""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from citysift.plans import cities, histograms, points, regions
from citysift.streaming import jobs as streams
from tests.conftest import normalise


@pytest.fixture()
def landing(spark, sf001, tmp_path):
    """A table folder whose city lines and points land file by file."""
    folder = str(tmp_path / "landing")
    staged = str(tmp_path / "staged")
    lines = spark.read.parquet(f"{sf001}/city_file_lines.parquet")
    cut = lines.select(F.percentile_approx(F.col("arrived_at").cast("long"), [0.33, 0.66])).first()[0]
    part = (
        F.when(F.col("arrived_at").cast("long") <= cut[0], 0)
        .when(F.col("arrived_at").cast("long") <= cut[1], 1)
        .otherwise(2)
    )
    lines.withColumn("part", part).write.partitionBy("part").parquet(f"{staged}/lines")
    pts = spark.read.parquet(f"{sf001}/point_samples.parquet")
    pts.withColumn("part", (F.col("point_id") % 3).cast("int")).write.partitionBy("part").parquet(f"{staged}/points")
    spark.read.parquet(f"{sf001}/region_file_lines.parquet").write.parquet(f"{folder}/region_file_lines.parquet")
    os.makedirs(f"{folder}/city_file_lines.parquet")
    os.makedirs(f"{folder}/point_samples.parquet")

    def land(i: int) -> None:
        for kind, table in (("lines", "city_file_lines"), ("points", "point_samples")):
            for n, f in enumerate(sorted(glob.glob(f"{staged}/{kind}/part={i}/*.parquet"))):
                shutil.copy(f, f"{folder}/{table}.parquet/part{i}-{n}.parquet")

    return folder, land


def _drop_last_commit(checkpoint: str) -> None:
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


CASES = [
    ("histogram", streams.stream_population_histogram, histograms.population_log_histogram),
    ("clean", streams.stream_clean_population, cities.clean_city_population),
    ("profile", streams.stream_city_profile_counters, cities.city_population_profile),
    ("labels", streams.stream_cities_with_region, regions.cities_with_region),
    ("pi", streams.stream_estimate_pi, points.estimate_pi_from_points),
    ("country-histogram", streams.stream_histogram_by_country, histograms.histogram_by_country),
]


@pytest.mark.parametrize("name,stream_job,batch_job", CASES, ids=[c[0] for c in CASES])
def test_stream_restarts_without_loss_or_recount(spark, landing, tmp_path, name, stream_job, batch_job):
    folder, land = landing
    checkpoint, output = str(tmp_path / "checkpoint"), str(tmp_path / "output")
    land(0)
    land(1)
    stream_job(spark, folder, checkpoint=checkpoint, output=output, max_files_per_trigger=1)
    first = normalise(batch_job(spark, folder).collect())
    land(2)
    _drop_last_commit(checkpoint)
    got = stream_job(spark, folder, checkpoint=checkpoint, output=output, max_files_per_trigger=1)
    expected = batch_job(spark, folder)
    assert got.columns == expected.columns
    assert normalise(got.collect()) == normalise(expected.collect())
    assert first != normalise(expected.collect())
    again = stream_job(spark, folder, checkpoint=checkpoint, output=output)
    assert normalise(again.collect()) == normalise(expected.collect())


def test_clean_stream_compaction_keeps_the_table(spark, landing, tmp_path):
    folder, land = landing
    checkpoint, output = str(tmp_path / "checkpoint"), str(tmp_path / "output")
    land(0)
    land(1)
    land(2)
    got = streams.stream_clean_population(
        spark, folder, checkpoint=checkpoint, output=output, max_files_per_trigger=1, compact_after=0
    )
    expected = normalise(cities.clean_city_population(spark, folder).collect())
    assert normalise(got.collect()) == expected
    assert glob.glob(f"{output}/base/v=*")
    assert streams.compact_clean_population_stream(spark, output) is None
    assert normalise(streams.read_clean_population_stream(spark, output).collect()) == expected


def test_late_file_with_old_timestamp_is_consumed(spark, landing, tmp_path):
    folder, land = landing
    checkpoint, output = str(tmp_path / "checkpoint"), str(tmp_path / "output")
    land(1)
    streams.stream_city_profile_counters(spark, folder, checkpoint=checkpoint, output=output)
    land(0)
    # The late file keeps a modification time a month older than the files already seen.
    for path in glob.glob(f"{folder}/city_file_lines.parquet/part0-*.parquet"):
        newest = max(os.path.getmtime(p) for p in glob.glob(f"{folder}/city_file_lines.parquet/part1-*.parquet"))
        os.utime(path, (newest - 30 * 86400, newest - 30 * 86400))
    got = streams.stream_city_profile_counters(spark, folder, checkpoint=checkpoint, output=output)
    assert normalise(got.collect()) == normalise(cities.city_population_profile(spark, folder).collect())


def test_output_belongs_to_its_checkpoint_and_settings(spark, landing, tmp_path):
    folder, land = landing
    checkpoint, output = str(tmp_path / "checkpoint"), str(tmp_path / "output")
    land(0)
    streams.stream_population_histogram(spark, folder, checkpoint=checkpoint, output=output)
    land(1)
    with pytest.raises(ValueError, match="not written from"):
        streams.stream_population_histogram(spark, folder, checkpoint=str(tmp_path / "new"), output=output)
    with pytest.raises(ValueError, match="not written from"):
        streams.stream_population_histogram(spark, folder, checkpoint=checkpoint, output=str(tmp_path / "new"))
    with pytest.raises(ValueError, match="other settings"):
        streams.stream_population_histogram(spark, folder, steps=100, checkpoint=checkpoint, output=output)
    got = streams.stream_population_histogram(spark, folder, checkpoint=checkpoint, output=output)
    assert normalise(got.collect()) == normalise(histograms.population_log_histogram(spark, folder).collect())


def test_late_file_dated_1970_is_consumed(spark, landing, tmp_path):
    folder, land = landing
    checkpoint, output = str(tmp_path / "checkpoint"), str(tmp_path / "output")
    land(1)
    streams.stream_clean_population(spark, folder, checkpoint=checkpoint, output=output)
    assert not os.path.exists(f"{checkpoint}/state")
    land(0)
    for path in glob.glob(f"{folder}/city_file_lines.parquet/part0-*.parquet"):
        os.utime(path, (0, 0))
    got = streams.stream_clean_population(spark, folder, checkpoint=checkpoint, output=output)
    assert normalise(got.collect()) == normalise(cities.clean_city_population(spark, folder).collect())
