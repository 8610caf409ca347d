"""Customer segmentation by k-means on scaled RFM measures, labelled from highest to lowest value.

K-means cluster IDs are arbitrary, so clusters are sorted by monetary value before labelling.
Otherwise the lowest-spending customers could be labelled as VIPs.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import create_literal_df
from tillroll.models.kmeans import SEED, Centre, Cluster, Points, nearest_centre
from tillroll.models.scaling import SCALED_MEASURES, Scaling
from tillroll.operators.customers import MEASURES
from tillroll.sources import files

# Segment names indexed by cluster ID. Any additional clusters get the last name.
SEGMENT_NAMES = ("VIP", "Loyal", "Potential", "At Risk")
_MONETARY = MEASURES.index("monetary")


def segment_name(cluster: Column, names: Sequence[str] = SEGMENT_NAMES) -> Column:
    """Map a cluster ID to its segment name, preserving nulls."""
    index = F.least(cluster, F.lit(len(names) - 1))
    return F.when(cluster.isNotNull(), F.get(F.lit(list(names)), index))


@dataclass(frozen=True)
class SegmentModel:
    """The feature scaling, cluster centres and segment names used to label customers."""

    scaling: Scaling
    centres: Sequence[Centre]
    names: Sequence[str] = SEGMENT_NAMES

    def assign(self, rfm: DataFrame) -> DataFrame:
        """Return each customer's nearest ``cluster``, ``distance`` to it and ``customer_segment``.

        All three are null if any of the customer's RFM measures is missing.
        """
        scaled = self.scaling.apply(rfm)
        return scaled.withColumn(
            "choice", nearest_centre(SCALED_MEASURES, self.centres)
        ).select(
            "customer_id",
            *MEASURES,
            "choice.cluster",
            F.sqrt("choice.cost").alias("distance"),
            segment_name(F.col("choice.cluster"), self.names).alias("customer_segment"),
        )

    def describe(self, rfm: DataFrame) -> DataFrame:
        """Return each segment's centre, size, cost and mean RFM measures."""
        centres = F.lit([list(centre) for centre in self.centres]).cast(
            "array<array<double>>"
        )
        centre = centres[F.col("cluster")]
        return (
            self.assign(rfm.dropna(subset=list(MEASURES)))
            .groupBy("cluster", "customer_segment")
            .agg(
                *(
                    centre[index].alias(name)
                    for index, name in enumerate(SCALED_MEASURES)
                ),
                F.count("*").alias("customers"),
                F.sum(F.col("distance") ** 2).alias("cost"),
                *(F.avg(name).alias(f"mean_{name}") for name in MEASURES),
            )
        )

    def save(self, spark: SparkSession, uri: str) -> None:
        """Save the model as a single human-readable JSON file."""
        files.write_json(spark, uri, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, uri: str) -> "SegmentModel":
        """Load a model written by ``save``."""
        payload = files.read_json(spark, uri)
        centres = tuple(map(tuple, payload["centres"]))
        return cls(Scaling(**payload["scaling"]), centres, tuple(payload["names"]))


# Fixed model for the built-in reports, whose segment definitions must be stable across runs.
STANDARD_MODEL = SegmentModel(
    Scaling(
        means={"recency": 200, "frequency": 60, "monetary": 2000},
        deviations={"recency": 200, "frequency": 100, "monetary": 4000},
    ),
    centres=(
        (-0.9, 3.1, 3.3),
        (-0.7, 0.8, 0.7),
        (-0.5, -0.2, -0.23),
        (1.3, -0.3, -0.31),
    ),
)


def get_customer_points(features: DataFrame) -> Points:
    """Return clustering points for the gold table's customers that have all three z-scores."""
    return Points(features, "customer_id", SCALED_MEASURES)


def _sort_by_monetary_desc(clusters: Iterable[Cluster]) -> list[Cluster]:
    return sorted(
        clusters, key=lambda cluster: (-cluster.centre[_MONETARY], cluster.centre)
    )


def _label_clusters(clusters: Sequence[Cluster], names: Sequence[str]) -> Column:
    """Label customers by nearest cluster, ranking clusters by their members' mean spend."""
    ranked = sorted(
        clusters, key=lambda cluster: (-cluster.mean[_MONETARY], cluster.mean)
    )
    nearest = nearest_centre(SCALED_MEASURES, [cluster.centre for cluster in ranked])
    return F.get(F.lit(list(names)), nearest["cluster"])


def train_model(
    features: DataFrame, names: Sequence[str] = SEGMENT_NAMES, seed: int = SEED
) -> SegmentModel:
    """Train a reusable model with one segment per name on the gold customer table."""
    (clusters,) = get_customer_points(features).train([(len(names), seed)])
    centres = tuple(cluster.centre for cluster in _sort_by_monetary_desc(clusters))
    return SegmentModel(Scaling.fit(features), centres, tuple(names))


def cluster_customers(
    features: DataFrame,
    names: Sequence[str] = SEGMENT_NAMES,
    seed: int = SEED,
    rank_by_value: bool = True,
) -> DataFrame:
    """Cluster and label the gold customer table. The label is null if any measure is null.

    If ``rank_by_value`` is False, names follow the arbitrary cluster IDs of the training run.
    """
    (clusters,) = get_customer_points(features).train([(len(names), seed)])
    if rank_by_value:
        label = _label_clusters(clusters, names)
    else:
        centres = [cluster.centre for cluster in clusters]
        label = segment_name(nearest_centre(SCALED_MEASURES, centres)["cluster"], names)
    return features.select("customer_id", *MEASURES, label.alias("customer_segment"))


def refit_centres(features: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Warm-start k-means from existing centres. This is deterministic and preserves cluster IDs."""
    clusters, iterations = get_customer_points(features).refit(centres)
    centre_schema = ", ".join(f"{name} double" for name in SCALED_MEASURES)
    return create_literal_df(
        features.sparkSession,
        [
            (index, *c.centre, c.size, c.cost, iterations)
            for index, c in enumerate(clusters)
        ],
        f"cluster int, {centre_schema}, customers bigint, cost double, rounds int",
    )


def compare_segment_counts(
    features: DataFrame, k_values: Sequence[int] = range(2, 9), seed: int = SEED
) -> DataFrame:
    """Return the cost and silhouette score for each k, skipping fits with fewer than k clusters."""
    spark = features.sparkSession
    points = get_customer_points(features)
    fits = points.train([(k, seed) for k in k_values])
    clusterings = [
        _sort_by_monetary_desc(clusters)
        for k, clusters in zip(k_values, fits)
        if len(clusters) == k
    ]
    silhouettes = points.silhouettes(*clusterings)
    rows = [
        (
            len(clusters),
            [list(cluster.centre) for cluster in clusters],
            [cluster.size for cluster in clusters],
            sum(cluster.cost for cluster in clusters),
            silhouettes[index],
            index == silhouettes.index(max(silhouettes)),
        )
        for index, clusters in enumerate(clusterings)
    ]
    return create_literal_df(
        spark,
        rows,
        "k int, centres array<array<double>>, sizes array<bigint>, "
        "cost double, silhouette double, best boolean",
    )


def compute_label_stability(
    features: DataFrame, seeds: Sequence[int] = range(SEED, SEED + 5)
) -> DataFrame:
    """Return each customer's segment per seed, majority segment and agreement rate."""
    points = get_customer_points(features)
    names = SEGMENT_NAMES
    fits = points.train([(len(names), seed) for seed in seeds])
    labels = F.array(*(_label_clusters(clusters, names) for clusters in fits))
    votes = F.array(
        *(len(seeds) - F.size(F.array_remove("segments", name)) for name in names)
    )
    majority_index = F.array_position("votes", F.array_max("votes")).cast("int") - 1
    with_votes = points.rows.withColumn("segments", labels).withColumn("votes", votes)
    return with_votes.select(
        "customer_id",
        "segments",
        segment_name(majority_index, names).alias("majority_segment"),
        (F.array_max("votes") / len(seeds)).alias("agreement"),
    )
