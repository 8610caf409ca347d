"""Intermediate steps of customer segmentation, from RFM features to segment labels."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import create_literal_df
from tillroll.models.kmeans import nearest_centre
from tillroll.models.scaling import (
    SCALED_MEASURES,
    compute_feature_statistics,
    scaled_customers,
)
from tillroll.models.segments import SEGMENT_NAMES, STANDARD_MODEL, get_customer_points
from tillroll.models.vectors import as_vector, vector_to_columns
from tillroll.operators.customers import MEASURES, compute_rfm
from tillroll.queries.inputs import load_silver, load_customer_features
from tillroll.queries.shared_sql import FEATURES, RFM, STANDARD_SEGMENTS

_COMPLETE_RFM = f"(FROM {RFM} WHERE recency IS NOT NULL AND monetary IS NOT NULL)"


def _build_measure_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    complete_rfm = compute_rfm(load_silver(spark, data_dir)).dropna()
    return complete_rfm.select("customer_id", as_vector(MEASURES).alias("features"))


def measure_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM feature vectors as arrays, excluding customers with any null feature."""
    return _build_measure_vectors(spark, data_dir).withColumn(
        "features", vector_to_array("features")
    )


MEASURE_VECTORS_SQL = f"""
SELECT customer_id, [recency, frequency, monetary]::DOUBLE[] AS features FROM {_COMPLETE_RFM}
"""


def flattened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten RFM feature vectors into scalar columns that dashboards can read."""
    vectors = _build_measure_vectors(spark, data_dir)
    return vectors.select("customer_id", *vector_to_columns("features", MEASURES))


FLATTENED_VECTORS_SQL = f"""
SELECT customer_id, recency::DOUBLE AS recency, frequency::DOUBLE AS frequency, monetary
FROM {_COMPLETE_RFM}
"""


def measure_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each RFM feature's mean and sample standard deviation without storing them."""
    return compute_feature_statistics(compute_rfm(load_silver(spark, data_dir))).drop(
        "customers"
    )


MEASURE_SPREAD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, avg({name}) AS mean, stddev_samp({name}) AS std_dev FROM {RFM}"
    for name in MEASURES
)


def standard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM z-scores without storing them."""
    return scaled_customers(load_silver(spark, data_dir)).drop(*MEASURES)


STANDARD_SCORES_SQL = f"SELECT * EXCLUDE (recency, frequency, monetary) FROM {FEATURES}"


def raw_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means and return the cluster centres with their arbitrary cluster IDs."""
    centres = get_customer_points(load_customer_features(spark, data_dir)).fit(
        len(SEGMENT_NAMES)
    )
    schema = ", ".join(
        ["cluster int", *(f"{feature} double" for feature in SCALED_MEASURES)]
    )
    return create_literal_df(
        spark,
        [(cluster_id, *centre) for cluster_id, centre in enumerate(centres)],
        schema,
    )


def raw_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's z-scores and the cluster ID of the nearest centre in ``raw_centres``."""
    features = load_customer_features(spark, data_dir)
    centres = get_customer_points(features).fit(len(SEGMENT_NAMES))
    cluster = nearest_centre(SCALED_MEASURES, centres)["cluster"].alias("cluster")
    return features.select("customer_id", *SCALED_MEASURES, cluster)


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cluster ID and segment label from the standard model."""
    segments = STANDARD_MODEL.assign(compute_rfm(load_silver(spark, data_dir)))
    return segments.select("customer_id", "cluster", "customer_segment")


SEGMENT_LABELS_SQL = (
    f"SELECT customer_id, cluster, customer_segment FROM {STANDARD_SEGMENTS}"
)
