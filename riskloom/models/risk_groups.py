"""Cluster symbols into risk groups with k-means on their daily return percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    percentile_approx,
    size,
    stddev_pop,
)

from riskloom.functions.quantiles import (
    BEST,
    LIKELY,
    WORST,
    nearest_rank_percentile,
    collect_sorted,
)
from riskloom.models.convergence import iterate_or_raise
from riskloom.workspace import checkpoint

_FEATURES = {"p05": WORST, "p50": LIKELY, "p95": BEST}
_SCALED_FEATURES = tuple(f"{name}_z" for name in _FEATURES)
# Squared distances below this are floating-point noise between equal points.
_SQUARED_DISTANCE_TOLERANCE = 1e-18
_MOST_PASSES = 300


def symbol_risk_groups(
    returns: DataFrame, n_groups: int = 4, min_dates: int = 60, tolerance: float = 0.005
) -> DataFrame:
    """Return each symbol's three percentiles and its ``group_no``, where 1 is the riskiest group.

    Lloyd's algorithm is initialised with equal-frequency bins of ``p05``, so it needs no seed and
    can only improve on them. Each iteration is one aggregation that returns a row per group. It
    stops once the fraction of symbols nearer to another group's centroid is at most ``tolerance``.
    """
    sorted_returns = returns.groupBy("symbol").agg(
        collect_sorted("return_pct").alias("ascending")
    )
    profiles = checkpoint(
        sorted_returns.filter(size("ascending") >= min_dates).select(
            "symbol",
            *(
                nearest_rank_percentile(col("ascending"), p).alias(name)
                for name, p in _FEATURES.items()
            ),
        )
    )
    means, stddevs, bin_edges = profiles.agg(
        array(*map(avg, _FEATURES)),
        array(*map(stddev_pop, _FEATURES)),
        percentile_approx("p05", [(i + 1) / n_groups for i in range(n_groups)]),
    ).collect()[0]
    if bin_edges is None:
        return profiles.withColumn("group_no", lit(1))

    points = profiles.withColumns(
        {
            scaled_name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for scaled_name, name, mean, stddev in zip(
                _SCALED_FEATURES, _FEATURES, means, stddevs, strict=True
            )
        }
    )
    initial_group = sum(
        ((col("p05") > edge).cast("int") for edge in bin_edges[:-1]), lit(1)
    )
    group, centroids = _run_kmeans(points, initial_group, n_groups, tolerance)
    groups_by_risk = lit(sorted(centroids, key=centroids.get))
    return points.withColumn(
        "group_no", array_position(groups_by_risk, group).cast("int")
    ).drop(*_SCALED_FEATURES)


def _run_kmeans(
    points: DataFrame, group: Column, n_groups: int, tolerance: float
) -> tuple[Column, dict[int, list[float]]]:
    """Run k-means to convergence and return the cluster assignment and the centroids.

    An empty cluster is reseeded at the point farthest from its nearest centroid.
    """
    stats = _summarise_clusters(
        points.withColumns({"group": group, "distance": lit(0.0)}), group
    )
    centroids = {row["group"]: row["mean"] for row in stats}
    reseeded = {}
    for _ in iterate_or_raise(_MOST_PASSES, "risk groups"):
        nearest, distance = _nearest_centroid(centroids | reseeded)
        assigned = points.withColumns({"group": nearest, "distance": distance})
        stats = _summarise_clusters(assigned, group)
        can_split = max(row["reach"] for row in stats) >= _SQUARED_DISTANCE_TOLERANCE
        reassigned_fraction = sum(row["n_moved"] for row in stats) / sum(
            row["size"] for row in stats
        )
        all_groups_used = len(centroids) == n_groups or not (reseeded or can_split)
        if all_groups_used and reassigned_fraction <= tolerance:
            break
        group = nearest
        centroids = {row["group"]: row["mean"] for row in stats}
        reseeded = {}
        if can_split and (empty_groups := set(range(1, n_groups + 1)) - set(centroids)):
            farthest = (
                assigned.orderBy(desc("distance"), "symbol")
                .select(*_SCALED_FEATURES)
                .first()
            )
            reseeded = {min(empty_groups): list(farthest)}
    return group, centroids


def _nearest_centroid(
    centroids: Mapping[int, Sequence[float]],
) -> tuple[Column, Column]:
    """Return columns for the nearest centroid's group and the squared distance to it."""
    distances = {
        group: " + ".join(
            f"pow({feature} - {coord}D, 2)"
            for feature, coord in zip(_SCALED_FEATURES, centroid, strict=True)
        )
        for group, centroid in sorted(centroids.items())
    }
    min_distance = f"array_min(array({', '.join(distances.values())}))"
    when_clauses = " ".join(
        f"WHEN {distance} THEN {group}" for group, distance in distances.items()
    )
    return expr(f"CASE {min_distance} {when_clauses} END"), expr(min_distance)


def _summarise_clusters(assigned: DataFrame, previous: Column) -> list[Row]:
    summaries = assigned.groupBy("group").agg(
        count("*").alias("size"),
        array(*map(avg, _SCALED_FEATURES)).alias("mean"),
        count_if(col("group") != previous).alias("n_moved"),
        F.max("distance").alias("reach"),
    )
    return summaries.collect()
