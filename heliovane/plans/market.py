"""Jobs that process the power exchange's time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.operators import anomalies, market
from heliovane.operators.anomalies import DEFAULT_RULES, AnomalyRules
from heliovane.periods import ALL_TIME, Period
from heliovane.plans import datasets
from heliovane.runs import JobRun
from heliovane.session import run_concurrently, materialize
from heliovane.sources.documents import DocumentSource
from heliovane.sources.inputs import Data, Inputs


def market_series_load(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Load exchange documents dated in ``period`` into ``market_series``, keeping the latest revision per data point.

    Documents with an unparseable date or time are counted and quarantined in ``unreadable_records``. Lines of a
    :class:`~heliovane.sources.documents.DocumentSource` that are not JSON objects are counted and quarantined in
    ``broken_documents``.
    """
    with JobRun(spark, "market_series_load", out_dir, period=period) as run:
        inputs = Inputs.of(spark, data)
        if isinstance(source := inputs.source("market_rows"), DocumentSource):
            run.set_aside("broken_documents", source.broken(spark))
        documents_df = inputs.read("market_rows")
        series_df = market.get_latest_values(
            market.normalize_market_rows(
                market.filter_market_window(documents_df, period)
            )
        )
        published_df, _ = run_concurrently(
            spark,
            lambda: run.publish("market_series", series_df),
            lambda: run.set_aside(
                "unreadable_records", market.find_unparseable_rows(documents_df)
            ),
        )
        return published_df


def power_labels(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Write ``power_labels``: wind and solar output rescaled to current capacity, so labels are comparable over time."""
    with JobRun(spark, "power_labels", out_dir, period=period) as run:
        inputs = Inputs.of(spark, data)
        labels_df = market.rescale_by_capacity(
            datasets.market_series(inputs, period), inputs.read("monthly_capacity")
        )
        return run.publish("power_labels", labels_df)


def market_alignment(
    spark: SparkSession, data: Data, *, period: Period = ALL_TIME
) -> DataFrame:
    """Align each province's twelve day-ahead and real-time series by timestamp."""
    return market.align_market_series(
        datasets.market_series(Inputs.of(spark, data), period)
    )


def latest_capacity(spark: SparkSession, data: Data) -> DataFrame:
    """Return the latest wind and solar capacity for each province; 0 means unknown."""
    return market.latest_capacity(Inputs.of(spark, data).read("monthly_capacity"))


def market_calendar_tags(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Tag each market timestamp with its time-of-day slot and day type (workday, weekend or holiday).

    Unmapped holiday names get a null tag and are reported as errors in ``unknown_holidays``.
    """
    with JobRun(spark, "market_calendar_tags", out_dir, period=period) as run:
        inputs = Inputs.of(spark, data)
        documents_df = market.filter_market_window(
            inputs.read("market_rows"), period.widen(days_before=1)
        )
        timestamps_df = materialize(
            market.normalize_market_rows(documents_df)
            .select("province", "date_time")
            .distinct()
        )
        tagged_df = market.tag_holidays(
            timestamps_df.filter(F.isnotnull("date_time") & period.covers()),
            inputs.read("holidays"),
        )
        run.report_errors("unknown_holidays", market.unknown_holidays(tagged_df))
        return tagged_df.drop("holiday_name")


def market_fault_flags(
    spark: SparkSession, data: Data, *, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Return all published wind and solar readings, flagging negative values, sudden jumps and stuck values."""
    readings_df = market.power_readings(datasets.market_series(Inputs.of(spark, data)))
    return anomalies.flag_faults(
        readings_df.select(*market.MARKET_KEY, "value"),
        market.MARKET_SERIES,
        "value",
        rules,
    )
