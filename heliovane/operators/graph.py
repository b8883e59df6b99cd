"""Weather similarity graph for each province's wind or solar sites."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliovane.operators.series import BLOCK_COL, SeriesSpec
from heliovane.session import RowCounter, materialize, get_shuffle_partitions

GRAPH = ("province", "technology")
CORRELATION_THRESHOLD = 0.45
SELF_LOOP_WEIGHT = 0.15
MIN_FALLBACK_WEIGHT = 0.001

_SITES_PER_STRIP = 32
_CORRELATION_SUMS = ("n", "a", "b", "aa", "bb", "ab")
# A variance this small, relative to the mean square, is floating-point error on a constant series.
_VARIANCE_TOLERANCE = 1e-12


def pair_correlations(values: DataFrame, sites_per_tile: int = 256) -> DataFrame:
    """Compute the absolute Pearson correlation of each site pair in a graph, over times when both have a ``value``.

    Sites are identified by ``site_rank``, and the result has ``low_rank <= high_rank``. To avoid a self-join, each
    task pivots one time block for two tiles of sites into a matrix and computes all pairwise sums by matrix
    multiplication. Only these partial sums are then shuffled and aggregated.
    """

    def compute_pair_sums(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        province, technology, _, low_tile, high_tile = (part.as_py() for part in key)
        ranks, col_idx = np.unique(table["site_rank"].to_numpy(), return_inverse=True)
        times, row_idx = np.unique(table["date_time"].to_numpy(), return_inverse=True)
        x, mask = np.zeros((2, len(times), len(ranks)))
        x[row_idx, col_idx], mask[row_idx, col_idx] = table["value"].to_numpy(), 1
        sum_x, sum_xx = x.T @ mask, (x * x).T @ mask
        sums = (mask.T @ mask, sum_x, sum_x.T, sum_xx, sum_xx.T, x.T @ x)
        tiles = ranks // sites_per_tile
        low, high = np.nonzero(np.triu(np.outer(tiles == low_tile, tiles == high_tile)))
        key_cols = {
            "province": pa.repeat(province, len(low)),
            "technology": pa.repeat(technology, len(low)),
        }
        rank_cols = {"low_rank": ranks[low], "high_rank": ranks[high]}
        return pa.table(
            {
                **key_cols,
                **rank_cols,
                **{
                    name: matrix[low, high]
                    for name, matrix in zip(_CORRELATION_SUMS, sums)
                },
            }
        )

    tile = f"int(site_rank div {sites_per_tile})"
    tiled = (
        SeriesSpec(GRAPH)
        .blocked(values.filter("value IS NOT NULL"))
        .selectExpr(
            "*",
            f"explode(sequence(0, int((n_sites - 1) div {sites_per_tile}))) AS _partner",
        )
        .selectExpr(
            *GRAPH,
            BLOCK_COL,
            f"least({tile}, _partner) AS _low_tile",
            f"greatest({tile}, _partner) AS _high_tile",
            "site_rank",
            "date_time",
            "value",
        )
    )
    sums_schema = ", ".join(f"{name} DOUBLE" for name in _CORRELATION_SUMS)
    totals = (
        tiled.groupBy(*GRAPH, BLOCK_COL, "_low_tile", "_high_tile")
        .applyInArrow(
            compute_pair_sums,
            f"province STRING, technology STRING, low_rank INT, high_rank INT, {sums_schema}",
        )
        .groupBy(*GRAPH, "low_rank", "high_rank")
        .agg(*(F.sum(name).alias(name) for name in _CORRELATION_SUMS))
    )
    scaled_var_a = "(n * aa - a * a)"
    scaled_var_b = "(n * bb - b * b)"
    return totals.selectExpr(
        *GRAPH,
        "low_rank",
        "high_rank",
        "bigint(n) AS n_times",
        f"""IF({scaled_var_a} > {_VARIANCE_TOLERANCE} * n * aa AND {scaled_var_b} > {_VARIANCE_TOLERANCE} * n * bb,
               least(abs(n * ab - a * b) / sqrt({scaled_var_a} * {scaled_var_b}), 1D), 0D) AS correlation""",
    )


def _as_edge_endpoint(nodes: DataFrame, prefix: str, *extra_cols: str) -> DataFrame:
    """Alias node columns as an edge endpoint: ``<prefix>_city``, ``<prefix>_rank`` and ``<prefix>_capacity``."""
    aliased_cols = (
        f"city AS {prefix}_city",
        f"site_rank AS {prefix}_rank",
        f"capacity AS {prefix}_capacity",
    )
    return nodes.selectExpr(*GRAPH, *aliased_cols, *extra_cols)


def _join_node_pairs(low: DataFrame, high: DataFrame) -> DataFrame:
    """Cross join low and high endpoints within each graph. Large graphs are partitioned into ``low_rank`` buckets."""
    join_keys = [*GRAPH, "_strip"]
    n_partitions = get_shuffle_partitions(low.sparkSession)
    bucketed = low.withColumn(
        "_strip", F.expr(f"low_rank div {_SITES_PER_STRIP}")
    ).repartition(n_partitions, *join_keys)
    replicated = high.withColumn(
        "_strip", F.expr(f"explode(sequence(0, n_sites div {_SITES_PER_STRIP}))")
    )
    return bucketed.join(replicated.hint("shuffle_hash"), join_keys)


def _symmetrize_pairs(pairs: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Emit each city pair in both directions as ``source_col`` and ``target_col``. Self-pairs are emitted once."""
    endpoints_sql = "explode(array_distinct(array(array(low_city, high_city), array(high_city, low_city)))) AS _ends"
    return pairs.selectExpr("*", endpoints_sql).selectExpr(
        "*", f"_ends[0] AS {source_col}", f"_ends[1] AS {target_col}"
    )


def site_correlation(nodes: DataFrame, values: DataFrame) -> DataFrame:
    """Return the full correlation matrix of each graph's observed sites. Undefined entries are 0; the diagonal is 1."""
    observed = nodes.filter("observed")
    pairs = _join_node_pairs(
        _as_edge_endpoint(observed, "low"),
        _as_edge_endpoint(observed, "high", "n_sites"),
    ).filter("low_rank <= high_rank")
    joined = pairs.join(
        pair_correlations(values), [*GRAPH, "low_rank", "high_rank"], "left"
    )
    return _symmetrize_pairs(joined, "city_a", "city_b").selectExpr(
        *GRAPH,
        "city_a",
        "city_b",
        "coalesce(n_times, 0) AS n_times",
        "IF(city_a = city_b, 1D, coalesce(correlation, 0D)) AS correlation",
    )


def build_site_graph(
    nodes: DataFrame, values: DataFrame, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Build each graph's directed edges with their ``kind`` and ``weight``. Weights between sites grow with capacity.

    - 'self': a self-loop on every node.
    - 'correlated': links two observed sites, weighted by how far their correlation exceeds the threshold.
    - 'weak': links a site with no weather data to every other site.
    - 'fallback': weighted by capacity alone, when fewer than two observed sites leave nothing to correlate.
    """
    graph_window = Window.partitionBy(*GRAPH)
    nodes = nodes.withColumns(
        {
            "_largest": F.max("capacity").over(graph_window),
            "_measurable": F.count_if("observed").over(graph_window) >= 2,
        }
    )
    low = _as_edge_endpoint(nodes, "low", "observed", "_largest", "_measurable")
    capacity_factor = (
        "log1p(low_capacity) * log1p(high_capacity) / pow(log1p(_largest), 2)"
    )
    pair_keys = (*GRAPH, "low_city", "high_city")

    correlated_edges = (
        pair_correlations(values)
        .filter(f"low_rank < high_rank AND correlation > {threshold}D")
        .join(low, [*GRAPH, "low_rank"])
        .join(_as_edge_endpoint(nodes, "high"), [*GRAPH, "high_rank"])
        .selectExpr(
            *pair_keys,
            "'correlated' AS kind",
            f"(correlation - {threshold}D) * {capacity_factor} AS weight",
        )
    )
    unobserved_edges = (
        _join_node_pairs(
            low.filter("NOT observed"),
            _as_edge_endpoint(nodes, "high", "n_sites", "observed AS _lends"),
        )
        .filter("_lends OR low_rank < high_rank")
        .selectExpr(
            *pair_keys,
            "IF(_measurable, 'weak', 'fallback') AS kind",
            f"IF(_measurable, {threshold}D * {capacity_factor}, greatest({capacity_factor}, {MIN_FALLBACK_WEIGHT}D)) AS weight",
        )
    )
    self_loops = nodes.selectExpr(
        *GRAPH, "city", "city", "'self'", f"{SELF_LOOP_WEIGHT}D"
    )
    edges = _symmetrize_pairs(
        correlated_edges.union(unobserved_edges).union(self_loops),
        "source_city",
        "target_city",
    )
    return edges.select(*GRAPH, "source_city", "target_city", "kind", "weight")


def check_symmetric(edges: DataFrame) -> None:
    """Raise ``ValueError`` unless every edge has a reverse edge of the same weight."""
    reversed_edges = edges.selectExpr(
        *GRAPH, "target_city AS source_city", "source_city AS target_city", "weight"
    )
    if unmatched_edge := edges.join(
        reversed_edges, reversed_edges.columns, "left_anti"
    ).head():
        raise ValueError(
            f"The site graph is not symmetric: {unmatched_edge} has no equal reverse edge."
        )


def graph_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find each node's connected component, labeled by its lowest ``site_id``, and its ``hops`` from the largest site.

    Both are propagated along the edges in the same joins until convergence. Self-loops preserve a node's own state.
    """
    capacity_window = Window.partitionBy(*GRAPH).orderBy(F.desc("capacity"), "site_id")
    is_largest = F.row_number().over(capacity_window) == 1
    state = nodes.select(
        *GRAPH,
        "city",
        F.col("site_id").alias("component_id"),
        F.when(is_largest, 0).alias("hops"),
    )
    is_self_loop = "source_city = target_city"
    while True:
        messages = edges.join(
            state.withColumnRenamed("city", "source_city"), [*GRAPH, "source_city"]
        )
        next_state = messages.groupBy(*GRAPH, F.col("target_city").alias("city")).agg(
            F.expr("min(component_id) AS component_id"),
            F.expr(f"min(hops + IF({is_self_loop}, 0, 1)) AS hops"),
            F.expr(f"min(IF({is_self_loop}, component_id, NULL)) AS _old_component"),
            F.expr(f"min(IF({is_self_loop}, hops, NULL)) AS _old_hops"),
        )
        counter = RowCounter(
            changed="component_id != _old_component OR NOT hops <=> _old_hops"
        )
        state = materialize(
            counter.watch(next_state).drop("_old_component", "_old_hops")
        )
        if not counter.counts()["changed"]:
            size = F.count("city").over(Window.partitionBy(*GRAPH, "component_id"))
            return state.select(
                *GRAPH, "city", "component_id", size.alias("component_size"), "hops"
            )
