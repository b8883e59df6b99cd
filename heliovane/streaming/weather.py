"""Streaming jobs for weather forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliovane.operators import objects, versions, weather
from heliovane.operators.gaps import normalize_missing
from heliovane.operators.objects import WEATHER_FEED
from heliovane.operators.sites import SITE_KEY, as_coverage, merge_coverage
from heliovane.runs import JobRun
from heliovane.session import RowCounter, run_concurrently, materialize
from heliovane.sources.days import DAY, with_date_partition, collect_partition_dates
from heliovane.sources.inputs import Data, Inputs
from heliovane.sources.objects import ObjectTree, object_store
from heliovane.sources.schemas import CORE_MEASURES, SCHEMAS
from heliovane.sources.tables import BatchId
from heliovane.streaming.incremental import (
    get_or_create_daily_table,
    ingest_incremental,
    merge_daily_partitions,
)


def weather_file_stream(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming weather CSV files into ``station_weather``, keeping the latest revision of each forecast.

    Invalid lines are quarantined in ``bad_lines``. Returns ``station_weather`` once the stream stops.
    """
    key_columns = ("station_code", "date_time", "version")
    columns = (
        *key_columns,
        "object_key",
        "line_number",
        "update_time",
        *SITE_KEY,
        *CORE_MEASURES,
    )

    def deduplicate_forecasts(df: DataFrame) -> DataFrame:
        return versions.latest_revision(
            df, key_columns, ("update_time", "object_key", "line_number")
        )

    with JobRun(spark, "weather_file_stream", out_dir) as run:
        bucket = object_store(Inputs.of(spark, data))
        files_df = bucket.arrivals(
            spark,
            WEATHER_FEED.prefix,
            f"{run.out_dir}/_streams/{run.job}-files",
            files_per_batch,
        )
        empty_chunks_df = spark.createDataFrame(
            [], f"{SCHEMAS['bucket_objects']}, lines_skipped BIGINT"
        )
        template_df = objects.parse_lines(empty_chunks_df, WEATHER_FEED)
        weather_table = get_or_create_daily_table(
            run, "station_weather", template_df.select(*columns)
        )
        quarantine_table = run.table("bad_lines").create(
            objects.bad_lines(template_df).schema
        )

        def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            parsed_df = materialize(
                objects.parse_lines(bucket.pieces(batch_df), WEATHER_FEED)
            )
            valid_df = with_date_partition(
                objects.filter_valid_lines(parsed_df).select(*columns)
            )
            invalid_df = objects.exclude_ingested_files(
                objects.bad_lines(parsed_df), quarantine_table.read()
            )
            run_concurrently(
                spark,
                lambda: merge_daily_partitions(
                    weather_table,
                    valid_df,
                    collect_partition_dates(valid_df),
                    batch_id,
                    deduplicate_forecasts,
                ),
                lambda: quarantine_table.append(invalid_df, batch_id),
            )

        completed_files_df = files_df.filter(WEATHER_FEED.owns())
        ingest_incremental(
            run,
            completed_files_df,
            process_batch,
            every,
            until_idle=isinstance(bucket, ObjectTree),
        )
        return weather_table.read().drop(DAY)


def site_weather_stream(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return ``site_means``, the per-city mean of the latest station forecasts.

    A superseded value cannot be retracted from a stored mean, so the latest row per station is kept in
    ``latest_stations`` and the means for the affected dates are recomputed from it.
    """

    def compute_city_means(stations_df: DataFrame) -> DataFrame:
        return weather.site_mean(stations_df, CORE_MEASURES).drop("version_diff")

    with JobRun(spark, "site_weather_stream", out_dir) as run:
        inputs = Inputs.of(spark, data)
        stream_df = normalize_missing(
            inputs.stream("station_forecasts", files_per_batch), CORE_MEASURES
        )
        stream_df = stream_df.select(
            *SITE_KEY,
            *versions.STATION_TIME_KEY,
            *weather.ISSUE_KEY,
            *versions.REVISION_ORDER,
            *CORE_MEASURES,
        )
        stations_table = get_or_create_daily_table(run, "latest_stations", stream_df)
        means_table = get_or_create_daily_table(
            run, "site_means", compute_city_means(stream_df)
        )

        def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            site_forecasts_df = with_date_partition(
                versions.filter_forecast_window(batch_df, sites=inputs.read("sites"))
            )
            days = collect_partition_dates(site_forecasts_df)
            merge_daily_partitions(
                stations_table,
                site_forecasts_df,
                days,
                batch_id,
                versions.latest_forecast,
            )
            means_table.replace_days(
                with_date_partition(compute_city_means(stations_table.read(days))),
                days,
                batch_id,
            )

        ingest_incremental(run, stream_df, process_batch, every)
        return means_table.read().drop(DAY)


def station_coverage_stream(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return ``live_coverage``, the ``station_coverage`` of the whole feed.

    Each run reads only the key columns of new files. Run it after a load and pass its table to the daily jobs as their
    ``station_coverage``, so that neither job scans the feed's history for a site without weather data.
    """
    with JobRun(spark, "station_coverage_stream", out_dir) as run:
        stream_df = as_coverage(
            Inputs.of(spark, data).stream("station_forecasts", files_per_batch)
        )
        coverage_table = run.table("live_coverage").create(stream_df.schema)
        run.report(rows_read=0)

        def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            counter = RowCounter(rows="true")
            if coverage_table.replace(
                merge_coverage(
                    counter.watch(batch_df).unionByName(coverage_table.read())
                ),
                batch_id,
            ):
                run.report(
                    rows_read=run.figures["rows_read"] + counter.counts()["rows"]
                )

        ingest_incremental(run, stream_df, process_batch, every)
        return coverage_table.read()
