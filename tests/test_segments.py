from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset, get_sample_folder, table
from tillroll.models.scaling import SCALED_MEASURES, Scaling
from tillroll.models.segments import (
    SEGMENT_NAMES,
    STANDARD_MODEL,
    SegmentModel,
    cluster_customers,
    compare_segment_counts,
    compute_label_stability,
    refit_centres,
    segment_name,
    train_model,
)
from tillroll.queries.gold import customer_features
from tillroll.queries.model_steps import raw_centres, raw_clusters

MEASURE_SCHEMA = "customer_id bigint, recency int, frequency bigint, monetary double"


def scale_measures(spark, rows):
    measures_df = table(spark, rows, MEASURE_SCHEMA)
    return Scaling.fit(measures_df).apply(measures_df)


def squared_distances(points, centres):
    return ((np.asarray(points)[:, None] - np.asarray(centres)[None]) ** 2).sum(axis=2)


@pytest.fixture(scope="module")
def features(spark):
    return customer_features(spark, get_sample_folder("sf0.01"))


@pytest.fixture(scope="module")
def points(features):
    return features.toPandas().set_index("customer_id")[list(SCALED_MEASURES)].dropna()


def assert_good_clustering(points, labels):
    means = points.groupby(labels).mean().loc[list(SEGMENT_NAMES)]
    assert means["monetary_scaled"].is_monotonic_decreasing
    assigned_labels = labels[points.index].to_numpy()
    assert (
        means.index[squared_distances(points, means).argmin(axis=1)] == assigned_labels
    ).mean() >= 0.9
    cost = ((points.to_numpy() - means.loc[assigned_labels].to_numpy()) ** 2).sum()
    assert cost <= 0.75 * squared_distances(points, [points.mean()]).sum()


def test_well_separated_clusters_are_found_and_named_by_monetary_value(spark):
    centres = [(5, 200, 20000), (30, 100, 8000), (90, 30, 2000), (300, 5, 200)]
    rows = [
        (
            n,
            centres[n // 25][0] + n % 5,
            centres[n // 25][1] + n % 3,
            centres[n // 25][2] + n % 7,
        )
        for n in range(100)
    ]
    segments_df = cluster_customers(
        scale_measures(spark, [*rows, (100, 3, 1, None), (101, 3, 1, np.nan)])
    )
    labels = dict(segments_df.select("customer_id", "customer_segment").collect())
    assert labels == {
        **{n: SEGMENT_NAMES[n // 25] for n in range(100)},
        100: None,
        101: None,
    }


@pytest.mark.parametrize("distinct", [1, 2, 3])
def test_fewer_distinct_points_than_segments_use_first_segment_names(spark, distinct):
    rows = [(n, 1, 1, 0.1 * (distinct - n % distinct)) for n in range(30)]
    labels = collect_multiset(
        cluster_customers(scale_measures(spark, rows)),
        "customer_id",
        "customer_segment",
    )
    assert set(labels) == {(n, SEGMENT_NAMES[n % distinct]) for n in range(30)}


def test_segments_are_compact_and_independent_of_partitioning(features, points):
    segments_df = cluster_customers(features)
    assert_good_clustering(
        points, segments_df.toPandas().set_index("customer_id")["customer_segment"]
    )
    repartitioned_df = features.repartition(5, "monetary").sortWithinPartitions(
        F.desc("frequency")
    )
    assert collect_multiset(cluster_customers(repartitioned_df)) == collect_multiset(
        segments_df
    )


def test_saved_model_round_trips_and_describes_segments(
    spark, features, points, tmp_path
):
    model = train_model(features)
    model.save(spark, str(tmp_path / "model.json"))
    assert SegmentModel.load(spark, str(tmp_path / "model.json")) == model
    summary = model.describe(features).orderBy("cluster").toPandas()
    assert tuple(summary["customer_segment"]) == SEGMENT_NAMES
    assert summary["monetary_scaled"].is_monotonic_decreasing
    distances = squared_distances(points, summary[list(SCALED_MEASURES)])
    nearest = distances.argmin(axis=1)
    assert list(summary["customers"]) == list(np.bincount(nearest))
    assert list(summary["cost"]) == pytest.approx(
        np.bincount(nearest, distances.min(axis=1))
    )


def test_distance_ties_resolve_to_lower_cluster_id(spark):
    ones = dict.fromkeys(["recency", "frequency", "monetary"], 1)
    model = SegmentModel(Scaling(ones, ones), [(9, 9, 9), (0, 0, 2), (0, 0, -2)])
    assigned_df = model.assign(
        table(spark, [(1, 1, 1, 1.0), (2, None, 1, 1.0)], MEASURE_SCHEMA)
    )
    assignments = collect_multiset(
        assigned_df, "cluster", "distance", "customer_segment"
    )
    assert assignments == {(1, 2.0, "Loyal"): 1, (None, None, None): 1}


def test_extra_clusters_use_last_segment_name(spark):
    names = spark.range(6).select(segment_name(F.col("id").cast("int"))).collect()
    assert [name for (name,) in names] == [*SEGMENT_NAMES, "At Risk", "At Risk"]


def test_refit_matches_lloyds_algorithm(features, points):
    initial_centres = [*STANDARD_MODEL.centres, (500.0, -500.0, 0.0)]
    centres = np.array(initial_centres)
    iterations = 0
    max_shift = 1.0
    while iterations < 20 and max_shift > 1e-4:
        means = points.groupby(squared_distances(points, centres).argmin(axis=1)).mean()
        max_shift = np.linalg.norm(centres[means.index] - means, axis=1).max()
        centres[means.index] = means
        iterations += 1
    result = refit_centres(features, initial_centres).toPandas()
    assert result[list(SCALED_MEASURES)].to_numpy() == pytest.approx(centres)
    assert set(result["rounds"]) == {iterations}
    distances = squared_distances(points, centres)
    nearest = distances.argmin(axis=1)
    assert list(result["customers"]) == list(np.bincount(nearest, minlength=5))
    assert list(result["cost"]) == pytest.approx(
        np.bincount(nearest, distances.min(axis=1), 5)
    )


def test_silhouette_scores_match_pairwise_computation(features, points):
    pairwise_distances = squared_distances(points, points)
    rows = compare_segment_counts(features, [2, 4, 8]).collect()
    assert [row.k for row in rows] == [2, 4, 8]
    for row in rows:
        distances = squared_distances(points, row.centres)
        labels, scores = distances.argmin(axis=1), []
        sizes = np.bincount(labels)
        for label, point_distances in zip(labels, pairwise_distances):
            totals = np.bincount(labels, point_distances)
            a = totals[label] / max(sizes[label] - 1, 1)
            b = np.delete(totals / sizes, label).min()
            scores.append((b - a) / max(a, b) if sizes[label] > 1 else 0)
        assert row.sizes == list(sizes)
        assert row.cost == pytest.approx(distances.min(axis=1).sum())
        assert row.silhouette == pytest.approx(np.mean(scores))
        assert row.best == (row.silhouette == max(other.silhouette for other in rows))


def test_segment_counts_above_distinct_point_count_are_skipped(spark):
    features = scale_measures(spark, [(n, n % 3, 1, 5.0) for n in range(9)])
    assert [row.k for row in compare_segment_counts(features, [2, 3, 4]).collect()] == [
        2,
        3,
    ]


def test_compare_segment_counts_handles_only_two_customers(spark):
    features = scale_measures(spark, [(0, 5, 50, 1e6), (1, 300, 1, -3.0)])
    assert [row.sizes for row in compare_segment_counts(features).collect()] == [[1, 1]]


def test_label_stability_reports_majority_vote_of_valid_clusterings(features, points):
    result = compute_label_stability(features).toPandas().set_index("customer_id")
    for run in range(5):
        assert_good_clustering(points, result["segments"].str[run])
    for labels, majority, agreement in result.itertuples(index=False):
        votes = Counter(labels)
        assert majority == max(SEGMENT_NAMES, key=votes.__getitem__)
        assert agreement == votes[majority] / 5


def test_raw_centres_clusters_and_names_match_numpy(spark, features, points):
    folder = get_sample_folder("sf0.01")
    feature_cols = list(SCALED_MEASURES)
    centres = (
        raw_centres(spark, folder)
        .toPandas()
        .set_index("cluster")
        .loc[range(4), feature_cols]
    )
    nearest = squared_distances(points, centres).argmin(axis=1)
    assert points.groupby(nearest).mean().to_numpy() == pytest.approx(
        centres.to_numpy(), abs=0.02
    )

    expected = dict.fromkeys((row.customer_id for row in features.collect()), None)
    expected.update(zip(points.index, nearest))
    assert (
        dict(raw_clusters(spark, folder).select("customer_id", "cluster").collect())
        == expected
    )
    segments_df = cluster_customers(features, rank_by_value=False)
    names = {0: "VIP", 1: "Loyal", 2: "Potential", 3: "At Risk", None: None}
    assert dict(segments_df.select("customer_id", "customer_segment").collect()) == {
        customer: names[cluster] for customer, cluster in expected.items()
    }
