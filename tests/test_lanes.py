"""Test the salted fan-out join, which splits a province's nodes into buckets."""

from pyspark.sql import functions as F

from heliovane.operators.joins import fan_out
from tests.support import at, frame, make_df


def test_fan_out_joins_each_site_once_with_varying_bucket_counts(spark):
    rows = [("p", at(hours=n), 1 + n % 3) for n in range(30)]
    times_df = make_df(
        spark, rows, "province STRING, date_time TIMESTAMP_NTZ, lanes INT"
    )
    sites_df = make_df(
        spark, [("p", n) for n in range(7)], "province STRING, site_id LONG"
    )
    joined = frame(
        fan_out(times_df, sites_df, ["province"], F.col("lanes")),
        "date_time",
        "site_id",
    )
    assert list(joined.itertuples(index=False)) == [
        (*row, site_id) for row in rows for site_id in range(7)
    ]
