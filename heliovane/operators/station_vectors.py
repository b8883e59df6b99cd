"""Station weather as sparse MLlib vectors, with dedicated feature indices for each station across all provinces.

A province's row only populates its own stations' indices, so table size scales with the readings, not the vector width.
A *layout* has one row per station, with its index (``place``), the total station count (``n_places``) and the mean of
each measure (``centres``). Saving it with a model keeps the vector encoding consistent across runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from heliovane.operators.features import PROVINCE_TIME_KEY
from heliovane.operators.joins import salted_join
from heliovane.operators.series import BLOCK_COL, number_rows
from heliovane.operators.stations import STATION_KEY
from heliovane.session import materialize

STATION_VECTOR = "station_vector"


def build_vector_layout(weather: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Build and materialize the layout for the stations in ``weather``, ordered by province and station code."""
    # Round off floating-point differences caused by summation order so that reruns produce identical vectors.
    means = F.array(*(F.round(F.avg(name), 7) for name in measures)).alias("centres")
    stations = materialize(weather.groupBy(*STATION_KEY).agg(means))
    partitioned_df = materialize(
        stations.repartitionByRange(*STATION_KEY).withColumn(
            BLOCK_COL, F.spark_partition_id()
        )
    )
    numbered_df = number_rows(partitioned_df, [], STATION_KEY)
    return materialize(
        numbered_df.selectExpr(
            *STATION_KEY, "int(position) AS place", "int(length) AS n_places", "centres"
        )
    )


def vector_width(layout: DataFrame) -> int:
    """Return the vector size for a layout."""
    return next((row.n_places * len(row.centres) for row in layout.take(1)), 0)


def build_station_vectors(
    weather: DataFrame, layout: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Build and materialize one ``station_vector`` per province and time from one weather row per station and time.

    Index ``place * len(measures) + n`` holds the station's n-th measure minus its mean. Nulls are omitted, which is
    equivalent to imputing the station's mean. Stations missing from the layout are dropped.
    """
    entries_sql = ", ".join(
        f"struct(place * {len(measures)} + {n} AS at, double(`{name}`) - centres[{n}] AS value)"
        for n, name in enumerate(measures)
    )
    joined_df = salted_join(
        weather.select(*STATION_KEY, "date_time", *measures),
        layout,
        STATION_KEY,
        "inner",
    )
    non_null_entries = F.expr(
        f"sort_array(flatten(collect_list(filter(array({entries_sql}), one -> one.value IS NOT NULL))))"
    )
    # Build MLlib's internal sparse vector struct directly to avoid serializing rows to Python.
    width = vector_width(layout)
    vector_expr = f"struct(0Y AS type, {width} AS size, entries.at AS indices, entries.value AS values) AS {STATION_VECTOR}"
    vectors = (
        joined_df.groupBy(*PROVINCE_TIME_KEY)
        .agg(non_null_entries.alias("entries"))
        .selectExpr(*PROVINCE_TIME_KEY, vector_expr)
    )
    vector_field = StructField(
        STATION_VECTOR, VectorUDT(), metadata={"ml_attr": {"num_attrs": width}}
    )
    return materialize(
        vectors,
        read_as=StructType([*vectors.select(*PROVINCE_TIME_KEY).schema, vector_field]),
    )
