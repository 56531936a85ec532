"""Cluster states by their sector distribution to suggest comparable locations."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, count, dense_rank, expr

from sectorpulse.operators.events import per_event, sector_facts
from sectorpulse.operators.series import SERIES_KEYS
from sectorpulse.schemas import SECTORS
from sectorpulse.scratch import materialize

_SEEDS = range(20)
_MAX_ITERATIONS = 300


def cluster_states(
    events: DataFrame, state_lookup: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Assign the states in ``state_lookup`` to non-empty k-means clusters by each sector's share of their events.

    ``distance`` is the Euclidean distance to the cluster centroid. With at most ``num_clusters`` distinct profiles,
    each profile becomes its own cluster.
    """
    sector_counts = array(*(expr(f"count_if(sector = '{code}')") for code in SECTORS))
    state_counts = (
        per_event(sector_facts(events), SERIES_KEYS)
        .groupBy("state")
        .agg(count("*").alias("events"), sector_counts.alias("counts"))
    )
    # At most one row per lookup entry. Sorting makes the seeded initialisation, and so the result, deterministic.
    profiles = materialize(
        state_counts.join(state_lookup, col("state") == col("state_code"))
        .selectExpr("state", "events", "transform(counts, n -> n / events) AS profile")
        .orderBy("state"),
        "state-profiles",
    )
    if profiles.select("profile").distinct().count() > num_clusters:
        clustered = _fit_kmeans(profiles, num_clusters)
    else:
        clustered = profiles.withColumn(
            "cluster", dense_rank().over(Window.orderBy("profile")) - 1
        )

    squared_diffs = (
        f"pow(profile[{i}] - avg(profile[{i}]) OVER (PARTITION BY cluster), 2)"
        for i in range(len(SECTORS))
    )
    return clustered.selectExpr(
        "state", "events", "cluster", f"sqrt({' + '.join(squared_diffs)}) AS distance"
    )


def _fit_kmeans(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    points = profiles.withColumn("features", array_to_vector("profile"))
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            tol=0.0,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster",
        ).fit(points)
        if all(model.summary.clusterSizes):
            return model.transform(points)
    raise RuntimeError(f"No start gave {num_clusters} non-empty clusters")
