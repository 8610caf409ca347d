"""K-means clustering over scalar feature columns.

MLlib trains from a random initialisation. A fitted model is just a short list of centres, so
cluster assignment, evaluation and warm starts use plain column expressions and aggregations.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import cycle

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.models.vectors import as_vector, prepare_clustering_input
from tillroll.session import run_concurrently

# Random seed for the segmentation model, and MLlib's default stopping criteria.
SEED = 42
MAX_ITERATIONS = 20
TOLERANCE = 1e-4
# The default block solver fails when initialisation finds fewer centres than requested.
SOLVER = "row"
_TRAINING = {"maxIter": MAX_ITERATIONS, "tol": TOLERANCE, "solver": SOLVER}

Centre = tuple[float, ...]


def _squared_distance_sql(
    feature_cols: Sequence[str], point: Sequence[float | str]
) -> str:
    """Build SQL for each row's squared distance to a point given as numbers or column names."""
    terms = [
        coord if isinstance(coord, str) else f"double('{float(coord)!r}')"
        for coord in point
    ]
    return " + ".join(
        f"pow(`{col_name}` - {term}, 2)"
        for col_name, term in zip(feature_cols, terms, strict=True)
    )


def nearest_centre(
    feature_cols: Sequence[str], centres: Sequence[Sequence[float | str]]
) -> Column:
    """Return ``(cost, cluster)``: the squared distance to the nearest centre and its index.

    Ties go to the lowest index. Null if any coordinate is null or NaN, or if there are no centres.
    """
    candidates = [
        F.expr(
            f"struct({_squared_distance_sql(feature_cols, centre)} AS cost, {cluster_id} AS cluster)"
        )
        for cluster_id, centre in enumerate(centres)
    ]
    null_struct = F.lit(None).cast("struct<cost: double, cluster: int>")
    has_all_features = F.nanvl(sum(map(F.col, feature_cols)), F.lit(None)).isNotNull()
    return F.when(has_all_features, F.least(null_struct, null_struct, *candidates))


@dataclass(frozen=True)
class Cluster:
    """A centre and statistics of its assigned points. An empty cluster's mean is its centre."""

    centre: Centre
    size: int
    mean: Centre
    cost: float

    @property
    def variance(self) -> float | None:
        """The mean squared distance of the points to their mean."""
        if not self.size:
            return None
        return max(self.cost / self.size - math.dist(self.centre, self.mean) ** 2, 0.0)


@dataclass(frozen=True)
class Points:
    """Rows of a materialized table with no missing features (``axes``), identified by ``key``."""

    table: DataFrame
    key: str
    axes: Sequence[str]

    @cached_property
    def rows(self) -> DataFrame:
        """The key and coordinates of each point."""
        return self.table.select(self.key, *self.axes).dropna(subset=list(self.axes))

    def fit(self, k: int, seed: int = SEED) -> list[Centre]:
        """Fit centres for ``k`` non-empty clusters, or fewer if there are fewer distinct points."""
        (clusters,) = self.train([(k, seed)])
        return [cluster.centre for cluster in clusters]

    def train(self, runs: Sequence[tuple[int, int]]) -> list[list[Cluster]]:
        """Train one model per ``(k, seed)``, as in ``fit``, and return the clusters of each.

        The input is prepared once for all runs, and one additional pass evaluates all models.
        """
        features_df = prepare_clustering_input(
            self.rows.withColumn("features", as_vector(self.axes)), self.key
        )
        if features_df is None:
            return [[] for _ in runs]

        def fit_centres(k: int, seed: int) -> list[Centre]:
            model = KMeans(k=k, seed=seed, **_TRAINING).fit(features_df)
            return [tuple(map(float, centre)) for centre in model.clusterCenters()]

        # Caching preserves partitioning, unlike files. Lost partitions are recomputed from the files.
        features_df = features_df.persist() if len(runs) > 1 else features_df
        try:
            models = run_concurrently(
                features_df.sparkSession, (partial(fit_centres, *run) for run in runs)
            )
        finally:
            features_df.unpersist()
        return [
            self._filled(clusters, k)
            for clusters, (k, _) in zip(self.measure(*models), runs)
        ]

    def _filled(self, clusters: list[Cluster], k: int) -> list[Cluster]:
        """Reseed empty or missing clusters with the points farthest from their nearest centre."""
        clusters = [cluster for cluster in clusters if cluster.size]
        if len(clusters) < k:
            k = self.rows.select(*self.axes).distinct().limit(k).count()
        while len(clusters) < k:
            centres = [cluster.centre for cluster in clusters]
            distance_desc = nearest_centre(self.axes, centres)["cost"].desc()
            farthest_point = (
                self.rows.orderBy(distance_desc, self.key).select(*self.axes).first()
            )
            (updated_clusters,) = self.measure([*centres, tuple(farthest_point)])
            clusters = [cluster for cluster in updated_clusters if cluster.size]
        return clusters

    def measure(self, *models: Sequence[Centre]) -> list[list[Cluster]]:
        """Compute cluster statistics for each list of centres in a single pass over the points."""
        if not any(models):
            return [[] for _ in models]
        cluster_stats = (
            self._assigned(models)
            .groupBy("model", "choice.cluster")
            .agg(F.count("*"), F.array(*map(F.avg, self.axes)), F.sum("choice.cost"))
            .collect()
        )
        clusters = [
            [Cluster(centre, 0, centre, 0.0) for centre in centres]
            for centres in models
        ]
        for model_id, cluster_id, size, mean, cost in cluster_stats:
            clusters[model_id][cluster_id] = Cluster(
                models[model_id][cluster_id], size, tuple(mean), cost
            )
        return clusters

    def refit(self, centres: Sequence[Centre]) -> tuple[list[Cluster], int]:
        """Warm-start Lloyd's algorithm from ``centres``, which MLlib's ``KMeans`` doesn't support.

        Returns the final clusters, in input order, and the number of iterations.
        """
        (clusters,) = self.measure(centres)
        for iterations in range(1, MAX_ITERATIONS + 1):
            max_shift = max(
                math.dist(cluster.centre, cluster.mean) for cluster in clusters
            )
            (clusters,) = self.measure([cluster.mean for cluster in clusters])
            if max_shift <= TOLERANCE:
                break
        return clusters, iterations

    def silhouettes(self, *clusterings: Sequence[Cluster]) -> list[float]:
        """Compute each clustering's mean silhouette score, using squared distance, in one pass.

        A point's mean squared distance to a cluster is its squared distance to the cluster's mean
        plus the cluster's variance, so no pairwise distances are needed.
        """
        if not clusterings:
            return []
        mean_distances = [
            F.expr(
                f"{_squared_distance_sql(self.axes, self._names('mean', n))} + variance_{n}"
            )
            for n in range(max(map(len, clusterings)))
        ]
        assignments_df = self._assigned(
            [[cluster.centre for cluster in clusters] for clusters in clusterings],
            [self._moments(clusters) for clusters in clusterings],
        )
        assigned_cluster = F.col("choice.cluster")
        cluster_size = F.array(*(f"size_{n}" for n in range(len(mean_distances))))[
            assigned_cluster
        ]
        intra_distance = F.col("spreads")[assigned_cluster] * F.try_divide(
            "size", F.col("size") - 1
        )
        inter_distance = F.array_min(
            F.filter("spreads", lambda _, cluster_id: cluster_id != assigned_cluster)
        )
        score = F.coalesce(
            F.try_divide(
                inter_distance - intra_distance,
                F.greatest(intra_distance, inter_distance),
            ),
            F.lit(0.0),
        )
        distances_df = assignments_df.withColumns(
            {"size": cluster_size, "spreads": F.array(*mean_distances)}
        )
        mean_scores = dict(distances_df.groupBy("model").agg(F.avg(score)).collect())
        return [mean_scores[model_id] for model_id in range(len(clusterings))]

    def _names(self, prefix: str, cluster_id: int) -> list[str]:
        return [f"{prefix}_{cluster_id}_{index}" for index in range(len(self.axes))]

    def _moments(self, clusters: Sequence[Cluster]) -> dict[str, float | None]:
        stats = {}
        for cluster_id, cluster in enumerate(clusters):
            stats.update(zip(self._names("mean", cluster_id), cluster.mean))
            stats.update(
                {
                    f"size_{cluster_id}": cluster.size,
                    f"variance_{cluster_id}": cluster.variance,
                }
            )
        return stats

    def _assigned(
        self, models: Sequence[Sequence[Centre]], model_stats: Sequence[Mapping] = ()
    ) -> DataFrame:
        """Return a row per point and ``model``, with its assignment (``choice``) and model stats.

        Model parameters are passed as data rather than inlined as literals, so Spark generates
        the same compact code for every iteration and for any number of models.
        """
        centre_cols = [
            self._names("centre", cluster_id)
            for cluster_id in range(max(map(len, models)))
        ]
        records = [dict(stats) for stats in model_stats or [{}] * len(models)]
        for record, centres in zip(records, models):
            # Pad smaller models by repeating their centres; ties resolve to the original centre.
            for col_names, centre in zip(centre_cols, cycle(centres)):
                record.update(zip(col_names, centre))
        fields_ddl = ", ".join(f"{name}: double" for name in max(records, key=len))
        model_params = F.from_json(
            F.lit(json.dumps(records)), f"array<struct<{fields_ddl}>>"
        )
        return (
            self.rows.select("*", F.posexplode(model_params).alias("model", "numbers"))
            .select(*self.rows.columns, "model", "numbers.*")
            .withColumn("choice", nearest_centre(self.axes, centre_cols))
        )
