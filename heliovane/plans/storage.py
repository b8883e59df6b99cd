"""Jobs that move weather data between stores and maintain the forecast store in their ``out_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.functions import clock
from heliovane.operators import mutations, objects, versions
from heliovane.operators.gaps import normalize_missing
from heliovane.operators.joins import join_series, union_batches
from heliovane.operators.mutations import Update
from heliovane.operators.objects import POWER_FEED, WEATHER_FEED
from heliovane.operators.sites import SITE_KEY
from heliovane.periods import Period
from heliovane.plans.datasets import FORECAST_KEY
from heliovane.plans.defaults import DAILY_LEADS, FORECAST_DAYS, HISTORY_DAYS, RUN_TIME
from heliovane.plans.forecast_store import ForecastStore
from heliovane.runs import JobRun
from heliovane.session import RowCounter, run_concurrently, materialize
from heliovane.sources.days import (
    DAY,
    UNDATED_PARTITION,
    with_date_partition,
    collect_partition_dates,
)
from heliovane.sources.inputs import Data, Inputs
from heliovane.sources.objects import ObjectTree, object_store
from heliovane.sources.schemas import (
    CORE_MEASURES,
    EXTENDED_MEASURES,
    PREDICTIONS,
    SOLAR_PREDICTION,
    STATION_MEASURES,
)
from heliovane.sources.tables import Table

# Maps each weather feed's source name in the archive to its input table and measures.
ARCHIVED_FEEDS = {
    "HRES": ("station_forecasts", STATION_MEASURES),
    "ENS_EXTEND": ("extended_forecasts", EXTENDED_MEASURES),
}
# Forecasts with a lead time of at least LONG_LEAD days expire after LONG_LEAD_RETENTION_DAYS.
LONG_LEAD, LONG_LEAD_RETENTION_DAYS = 2, 4


def warehouse_window_extract(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    period: Period | None = None,
    leads: tuple[int, int] = DAILY_LEADS,
) -> DataFrame:
    """Extract the station forecasts needed for a prediction run to ``weather_extract``, partitioned by valid date.

    All issues and revisions are kept; exact duplicates are dropped. To read from a SQL warehouse, pass a
    :func:`~heliovane.sources.readers.warehouse_table` source in ``data``; date and lead filters are then pushed down.
    """
    period = period or Period.resolve(run_time.date(), *FORECAST_DAYS).widen(
        days_before=HISTORY_DAYS
    )
    with JobRun(
        spark, "warehouse_window_extract", out_dir, period=period, leads=leads
    ) as run:
        inputs = Inputs.of(spark, data)
        inputs.check("station_forecasts")
        df = inputs.read("station_forecasts")
        df = versions.filter_forecast_window(
            df, valid=period, leads=leads, sites=inputs.read("sites")
        )
        columns = (
            "ingest_id",
            "station_code",
            *SITE_KEY,
            "date_time",
            "version",
            "version_diff",
            "update_time",
        )
        extract_df = (
            normalize_missing(df, STATION_MEASURES)
            .select(*columns, *STATION_MEASURES)
            .distinct()
        )
        return run.publish(
            "weather_extract", with_date_partition(extract_df), partition_by=DAY
        ).drop(DAY)


def bucket_inventory(
    spark: SparkSession, data: Data, *, prefix: str = "", key_pattern: str | None = None
) -> DataFrame:
    """List the objects whose key starts with ``prefix`` and contains a match for the regex ``key_pattern``.

    An empty listing raises ``FileNotFoundError``, because it usually means a wrong prefix or a stalled feed.
    """
    listing_df = object_store(Inputs.of(spark, data)).listing(spark, prefix)
    if key_pattern is not None:
        listing_df = listing_df.filter(F.col("object_key").rlike(key_pattern))
    if listing_df.isEmpty():
        raise FileNotFoundError(
            f"No object has the prefix {prefix!r} and matches {key_pattern or '.*'!r}."
        )
    return objects.list_objects(listing_df)


def _filter_unseen_files(df: DataFrame, table: Table) -> DataFrame:
    return objects.exclude_ingested_files(df, table.read()) if table.exists() else df


def weather_file_load(
    spark: SparkSession, data: Data, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest new weather CSV files, appending valid lines to ``weather_lines`` and invalid ones to ``bad_lines``.

    Each table skips the files it has already ingested, so reruns and restarts are idempotent.
    """
    columns = (
        "object_key",
        "line_number",
        "station_code",
        *WEATHER_FEED.times,
        *SITE_KEY,
        *CORE_MEASURES,
    )
    with JobRun(spark, "weather_file_load", out_dir) as run:
        weather_table = run.table("weather_lines", partition_by="version_date")
        quarantine_table = run.table("bad_lines")
        bucket = object_store(Inputs.of(spark, data))
        new_files_df = _filter_unseen_files(
            bucket.listing(spark, WEATHER_FEED.prefix).filter(WEATHER_FEED.owns()),
            weather_table,
        )
        counter = RowCounter(
            good_lines="problem IS NULL", bad_lines="problem IS NOT NULL"
        )
        parsed_df = materialize(
            counter.watch(
                objects.parse_lines(bucket.pieces(new_files_df), WEATHER_FEED)
            )
        )
        run.report(**counter.counts())
        # Write the quarantine table first: once a file's valid lines are loaded, the file is not read again.
        quarantine_table.append(
            _filter_unseen_files(objects.bad_lines(parsed_df), quarantine_table)
        )
        weather_table.append(
            objects.filter_valid_lines(parsed_df).select(
                *columns, F.to_date("version").alias("version_date")
            )
        )
        return weather_table.read().drop("version_date")


def weather_archive_append(
    spark: SparkSession, data: Data, *, out_dir: str | None = None
) -> DataFrame:
    """Append both weather feeds to ``weather_archive`` and return reconciliation metrics per feed and issue date.

    Rows whose ``ingest_id`` is already archived for their feed are skipped, so restarts are idempotent and
    only new rows are appended.
    """
    with JobRun(spark, "weather_archive_append", out_dir) as run:
        inputs = Inputs.of(spark, data)
        archive_table = run.table("weather_archive", partition_by="version_date")
        existing_df = archive_table.read() if archive_table.exists() else None
        for source, (table_name, measures) in ARCHIVED_FEEDS.items():
            df = normalize_missing(inputs.read(table_name), measures)
            if existing_df is not None:
                df = join_series(
                    df,
                    existing_df.filter(F.col("meteo_source") == source),
                    ["ingest_id"],
                    "left_anti",
                )
            archive_table.append(
                df.withColumns(
                    {
                        "meteo_source": F.lit(source),
                        "version_date": F.to_date("version"),
                    }
                )
            )
        return (
            archive_table.read()
            .groupBy("meteo_source", "version_date")
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr("count(DISTINCT station_code) AS n_stations"),
                F.expr("min(date_time) AS first_time"),
                F.expr("max(date_time) AS last_time"),
                F.expr("count(windspeed_100m) AS n_windspeed"),
                F.expr("count(winddir_100m) AS n_winddir"),
                F.expr("count(pressure_surface) AS n_pressure"),
            )
        )


def forecast_csv_upsert(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    csv_folder: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert forecast CSV files into the forecast store and return its rows with a ``status`` column.

    Reads the object store's power feed, or all CSV files under ``csv_folder``. Later files and lines take precedence.
    ``target`` selects a store outside ``out_dir``. Invalid lines are written to ``skipped_lines``, and files with
    no lines are listed in ``empty_files``.
    """
    with JobRun(
        spark, "forecast_csv_upsert", out_dir, csv_folder=csv_folder, target=target
    ) as run:
        inputs = Inputs.of(spark, data)
        store = ForecastStore(run, inputs, target)
        bucket = ObjectTree(csv_folder) if csv_folder else object_store(inputs)
        feed = replace(POWER_FEED, prefix="") if csv_folder else POWER_FEED
        chunks_df = bucket.pieces(
            bucket.listing(spark, feed.prefix).filter(feed.owns())
        )
        counter = RowCounter(applied_lines="problem IS NULL")
        parsed_df = materialize(counter.watch(objects.parse_lines(chunks_df, feed)))
        run.report(**counter.counts())
        affected_dates = collect_partition_dates(
            with_date_partition(objects.filter_valid_lines(parsed_df))
        )
        unaffected_df = (
            with_date_partition(store.forecasts())
            .filter(~F.col(DAY).isin(affected_dates))
            .drop(DAY)
            .withColumn("status", F.lit("kept"))
        )
        merged_df = mutations.upsert_by_key(
            store.forecasts(affected_dates),
            objects.filter_valid_lines(parsed_df),
            FORECAST_KEY,
            supplied={name: F.col(f"has_{name}") for name in PREDICTIONS},
            order=("modified_time", "object_key", "line_number"),
        )
        run_concurrently(
            spark,
            lambda: store.write(affected_dates, merged_df),
            lambda: run.set_aside("skipped_lines", objects.bad_lines(parsed_df)),
            lambda: run.set_aside("empty_files", objects.empty_files(chunks_df)),
        )
        return merged_df.unionByName(unaffected_df).drop("update_time")


def forecast_change_replay(
    spark: SparkSession, data: Data, *, out_dir: str | None = None
) -> DataFrame:
    """Apply the change log of inserts, upserts and deletes to the forecast store in a single transaction.

    Changes with an unknown operation or an incomplete key are written to ``skipped_changes``. Replays are idempotent.
    """
    with JobRun(spark, "forecast_change_replay", out_dir) as run:
        inputs = Inputs.of(spark, data)
        store = ForecastStore(run, inputs)
        changes_df = normalize_missing(inputs.read("forecast_changes"), PREDICTIONS)
        is_valid = mutations.is_valid_change(FORECAST_KEY)
        affected_dates = collect_partition_dates(
            with_date_partition(changes_df.filter(is_valid))
        )
        merged_df = mutations.apply_changes(
            store.tracked(affected_dates), changes_df, FORECAST_KEY
        )
        counter = RowCounter(
            **{
                f"rows_{effect}": f"effect = '{effect}'"
                for effect in ("inserted", "updated", "deleted")
            }
        )
        run_concurrently(
            spark,
            lambda: store.write_tracked(
                affected_dates, counter.watch(merged_df).drop("effect")
            ),
            lambda: run.set_aside(
                "skipped_changes", changes_df.filter(~is_valid).distinct()
            ),
        )
        run.report(**counter.counts())
        return mutations.drop_tombstones(store.tracked()).select(
            *FORECAST_KEY, "meteo_source", *PREDICTIONS, "last_seq"
        )


def routine_updates(run_time: datetime) -> list[Update]:
    """Return the default updates: rename the ensemble source and zero solar output in the run date's 18:00 version."""
    return [
        Update({"meteo_source": "ENS"}, {"meteo_source": "ENS_EXTEND"}),
        Update(
            {"version": datetime.combine(run_time.date(), time(18))},
            {SOLAR_PREDICTION: 0.0},
        ),
    ]


def _get_affected_dates(df: DataFrame, updates: Sequence[Update]) -> set[date]:
    """Return the partition dates of rows matched by any update, plus those that may receive inserted or moved rows."""
    matched_df = df.filter(
        reduce(or_, (update.matches(df) for update in updates), F.lit(False))
    )
    target_timestamps = (
        {**update.match, **update.values}.get("date_time") for update in updates
    )
    return {
        *collect_partition_dates(with_date_partition(matched_df)),
        *(ts.date() if ts else UNDATED_PARTITION for ts in target_timestamps),
    }


def forecast_bulk_update(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    updates: Sequence[Update] | None = None,
) -> DataFrame:
    """Apply ``updates`` to the forecast store in order, setting ``update_time`` to the run time on affected rows."""
    updates = routine_updates(run_time) if updates is None else updates
    with JobRun(
        spark, "forecast_bulk_update", out_dir, run_time=run_time, updates=updates
    ) as run:
        store = ForecastStore(run, Inputs.of(spark, data))
        affected_dates = _get_affected_dates(store.forecasts(), updates)
        df, update_metrics = store.forecasts(affected_dates), []
        for update in updates:
            timestamped_update = Update(
                update.match, {"update_time": run_time, **update.values}
            )
            df, n_matched = mutations.update_where(df, timestamped_update)
            update_metrics.append(
                {"matched": n_matched, "inserted": 0 if n_matched else 1}
            )
        store.write(affected_dates, df)
        run.report(updates=update_metrics)
        return store.forecasts()


def forecast_retention_delete(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    condition: str | None = None,
) -> DataFrame:
    """Delete forecasts matching the SQL ``condition`` and return deleted and remaining counts per province.

    By default, deletes long-lead forecasts that are past their retention period.
    """
    with JobRun(
        spark,
        "forecast_retention_delete",
        out_dir,
        run_time=run_time,
        condition=condition,
    ) as run:
        cutoff = datetime.combine(
            run_time.date() - timedelta(days=LONG_LEAD_RETENTION_DAYS), time.min
        )
        is_expired = (F.col("version") < clock.timestamp(cutoff)) & (
            F.col("version_diff") >= LONG_LEAD
        )
        store = ForecastStore(run, Inputs.of(spark, data))
        before_df = store.rows()
        delete_condition = F.expr(condition) if condition else is_expired
        affected_dates = collect_partition_dates(
            with_date_partition(before_df.filter(delete_condition))
        )
        store.write(
            affected_dates,
            mutations.delete_where(store.rows(affected_dates), delete_condition),
        )
        after_df = store.rows().selectExpr("province", "version", "true AS remains")
        combined_df = union_batches([before_df.select("province"), after_df])
        return combined_df.groupBy("province").agg(
            F.expr("count_if(remains IS NULL) - count(remains) AS n_deleted"),
            F.expr("count(remains) AS n_remaining"),
            F.expr("min(version) AS oldest_version"),
            F.expr("max(version) AS newest_version"),
        )
