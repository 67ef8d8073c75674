"""Tests comparing clustering with a reference k-means implementation on the full dataset."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from playtally.models import kmeans, segments
from playtally.models.blocks import packed
from playtally.models.features import BEHAVIOUR_FEATURES, build_modelling_table
from playtally.operators import figures
from playtally.queries import segments as queries
from playtally.queries.sql import load_sql
from playtally.session import create_local_dataframe
from playtally.sources.inputs import scan_events
from tests import awkward
from tests.support import add_file, assert_same_rows, rows, run_sql

FEATURES = list(BEHAVIOUR_FEATURES)


def z_scores(pdf, reference_pdf=None):
    values = (
        (pdf if reference_pdf is None else reference_pdf)[FEATURES]
        .astype(float)
        .fillna(0)
    )
    stddev = values.std(ddof=0).replace(0, 1)
    return ((pdf[FEATURES].astype(float).fillna(0) - values.mean()) / stddev).to_numpy()


def assign_clusters(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def compute_centroids(points, labels):
    return pd.DataFrame(points).groupby(labels).mean().to_numpy()


def run_lloyd_kmeans(points, centroids):
    centroids, labels = centroids.copy(), None
    while not np.array_equal(labels, labels := assign_clusters(points, centroids)):
        centroids[np.unique(labels)] = compute_centroids(points, labels)
    return labels, centroids


def find_min_inertia(points, k):
    rng, inertias = np.random.default_rng(k), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            cost = ((points - centroids[assign_clusters(points, centroids)]) ** 2).sum(
                axis=1
            )
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=cost / cost.sum())]]
            )
        labels, centroids = run_lloyd_kmeans(points, centroids)
        inertias.append(((points - centroids[labels]) ** 2).sum())
    return min(inertias)


def build_players_with_sessions(spark, session_counts):
    """Build a player DataFrame in which every feature except the session count is constant."""
    df = create_local_dataframe(
        spark, enumerate(session_counts), "n int, total_sessions long"
    )
    constant_cols = [
        f"1.0D AS {name}" for name in ("total_playtime_mins", *FEATURES[1:])
    ]
    return df.selectExpr("string(n) AS player_id", "total_sessions", *constant_cols)


@pytest.fixture(scope="module")
def segmentation(players):
    return segments.fit_segments(players, segments.ELBOW_KS)


def test_elbow_inertia_is_within_tolerance_of_reference_fits(
    spark, players, segmentation
):
    points = z_scores(players.orderBy("player_id").toPandas())
    ks, inertias, sizes = zip(*rows(segmentation.elbow_curve(spark)))
    assert ks == tuple(range(2, 9)) and set(sizes) == {len(points)}
    assert list(inertias) == sorted(inertias, reverse=True)
    assert all(
        inertia <= 1.05 * find_min_inertia(points, k)
        for k, inertia in zip(ks, inertias)
    )


def test_players_are_assigned_to_nearest_centroid_with_exact_inertia(
    players, segmentation
):
    pdf = segmentation.cluster_players(players).toPandas()
    points = z_scores(pdf)
    labels = pdf["cluster"].to_numpy()
    centroids = compute_centroids(points, labels)
    assert (assign_clusters(points, centroids) == labels).all()
    assert segmentation.fits[4].inertia == pytest.approx(
        ((points - centroids[labels]) ** 2).sum()
    )
    assert np.array(segmentation.model().centres) == pytest.approx(centroids)


def test_fit_is_independent_of_partitioning_and_other_k_values(players, segmentation):
    single_k_fit = segments.fit_segments(players.repartition(3))
    assert rows(single_k_fit.cluster_players(players)) == rows(
        segmentation.cluster_players(players)
    )


def test_profiles_are_unscaled_means_ignoring_nulls(players, segmentation):
    clustered_df = segmentation.cluster_players(players)
    groups = clustered_df.toPandas().groupby("cluster")
    means = groups[[*FEATURES, "is_churned"]].mean().round(2)
    expected = pd.concat([groups.size(), means], axis=1).itertuples()
    assert_same_rows(
        segments.segment_profiles(clustered_df).drop("segment_label").collect(),
        expected,
    )


def test_cluster_count_is_capped_at_distinct_points_with_zero_inertia(spark):
    fits = segments.fit_segments(
        build_players_with_sessions(spark, [1, 1, 5, 9, 9]), [2, 3, 4]
    ).fits
    assert [len(fit.centres) for fit in fits.values()] == [2, 3, 3]
    assert [round(fit.inertia, 9) > 0 for fit in fits.values()] == [True, False, False]


def test_fit_converges_on_large_input_without_separated_clusters(spark):
    session_counts = np.random.default_rng(1).gamma(3, 400, 5000).astype(int)
    df = build_players_with_sessions(spark, session_counts.tolist())
    pdf = segments.fit_segments(df, [3], starts=2).cluster_players(df, 3).toPandas()
    points = z_scores(pdf)
    labels = pdf["cluster"].to_numpy()
    assert (assign_clusters(points, compute_centroids(points, labels)) == labels).all()


def test_refits_when_inertia_increases_with_k(spark, monkeypatch):
    df = create_local_dataframe(
        spark, enumerate([0.0, 1.0, 2.0, 50.0, 99.0]), "n int, x double"
    )
    monkeypatch.setattr(
        kmeans, "_seed_centres", lambda *_: [np.array([[0.0], [90.0], [999.0]])]
    )
    fits = kmeans.fit_best_clusterings(df, "n", ["x"], [2, 3], starts=1)
    assert (
        fits[3].means.ravel().tolist() == [1, 50, 99]
        and fits[3].inertia < fits[2].inertia
    )


def test_partial_aggregates_are_merged_by_tree_reduction(spark, monkeypatch):
    monkeypatch.setattr("playtally.models.blocks._FAN_IN", 2)
    with packed(spark.range(0, 100, numPartitions=7)) as blocks:
        assert blocks.total(lambda block: block.sum(axis=1)).tolist() == [4950]


def test_isolated_point_between_dense_clusters_gets_own_cluster(spark):
    df = build_players_with_sessions(spark, [0] * 400 + [50] + [100] * 400)
    assert segments.fit_segments(df, [3], starts=1).fits[3].sizes.tolist() == [
        400,
        1,
        400,
    ]


def test_lloyd_keeps_empty_cluster_centroid_and_respects_max_iterations(spark):
    with packed(
        create_local_dataframe(spark, zip([0.0, 2.0, 10.0]), "x double")
    ) as blocks:
        initial_centroids = np.array([[0.0], [1.0], [99.0]])
        (one_iteration_fit,) = kmeans.run_lloyd(
            blocks, [initial_centroids], max_iterations=1
        )
        (converged_fit,) = kmeans.run_lloyd(blocks, [initial_centroids])
    assert one_iteration_fit.means.ravel().tolist() == [0, 6, 99]
    assert converged_fit.means.ravel().tolist() == [1, 10, 99]


def test_assignment_computes_direct_distances_only_for_near_ties(monkeypatch):
    centroids = np.array([[0.1, 0.7], [0.3, 0.7], [-2.0, 1.0]])
    boundary_points = np.column_stack([np.full(20, 0.2), np.linspace(0, 1, 20)])
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(5000, 2)), boundary_points]
    )
    compute_distances = kmeans._distances
    block_sizes = []
    distances = compute_distances(points.T, centroids)

    def spy_on_distances(block, centroids):
        block_sizes.append(block.shape[1])
        return compute_distances(block, centroids)

    monkeypatch.setattr(kmeans, "_distances", spy_on_distances)
    totals = [
        np.bincount(distances.argmin(axis=0), values) for values in (None, *points.T)
    ]
    expected = np.concatenate([[distances.min(axis=0).sum()], *totals])
    assert kmeans._compute_assignment_sums(points.T, [centroids]) == pytest.approx(
        expected, rel=1e-12
    )
    assert block_sizes == [20]


def test_assignment_and_inertia_are_numerically_stable_far_from_origin():
    points = 1e9 + np.array([[0.0, 1.0, 2.0, 3.0]])
    centroids = 1e9 + np.array([[0.0], [2.0]])
    assert kmeans._compute_assignment_sums(points, [centroids]).tolist() == [
        2,
        2,
        2,
        2e9 + 1,
        2e9 + 5,
    ]


def test_cluster_ranked_top_on_two_metrics_keeps_first_label(spark):
    profiles_df = create_local_dataframe(
        spark,
        [
            (0, 2.0, 0.0, 0.9),
            (1, 41.97, 50.0, 0.1),
            (2, 10.0, 40.0, 0.9),
            (3, 10.0, 1.0, 0.125),
        ],
        "cluster int, total_sessions double, total_spent_usd double, is_churned double",
    )
    assert rows(figures.segment_board(segments.label_segments(profiles_df))) == [
        (1, 1, "Power players", 41, 10, 100),
        (2, 2, "Casual browsers", 10, 90, 24),
        (3, 3, "Casual browsers", 10, 12, 24),
        (4, 0, "At-risk players", 2, 90, 5),
    ]


def test_top_clusters_get_distinct_labels_that_players_inherit(spark):
    clustered_df = create_local_dataframe(
        spark,
        [("a", 0, 2, 0.0, True), ("b", 1, 90, 5.0, False), ("c", 2, 9, 70.0, False)]
        + [("d", 3, 3, 1.0, False), ("e", 2, 7, 50.0, True)],
        "player_id string, cluster int, total_sessions long, total_spent_usd double, "
        "is_churned boolean",
    )
    missing_cols = {*FEATURES, "player_type"} - {*clustered_df.columns}
    clustered_df = clustered_df.selectExpr(
        "*", *[f"1 AS {name}" for name in missing_cols]
    )
    labelled_df = segments.player_segments(
        clustered_df, segments.segment_profiles(clustered_df)
    )
    assert rows(labelled_df, "player_id", "segment_label") == [
        ("a", "At-risk players"),
        ("b", "Power players"),
        ("c", "High spenders"),
        ("d", "Casual browsers"),
        ("e", "High spenders"),
    ]


def test_repeatable_segments_match_reference_with_deterministic_init(players):
    pdf = players.toPandas().sort_values(["total_playtime_mins", "player_id"])
    points = z_scores(pdf)
    quartiles = 4 * np.arange(len(points)) // len(points)
    labels, centroids = run_lloyd_kmeans(points, compute_centroids(points, quartiles))
    expected = zip(
        pdf["player_id"], labels, np.linalg.norm(points - centroids[labels], axis=1)
    )
    assert_same_rows(segments.repeatable_segments(players).collect(), expected)


def test_two_players_keep_initial_quartiles_as_cluster_ids(spark):
    segments_df = segments.repeatable_segments(
        build_players_with_sessions(spark, [1, 2])
    )
    assert rows(segments_df) == [("0", 0, 0.0), ("1", 2, 0.0)]


def test_segment_migration_matches_recomputed_month_end_snapshots(
    spark, awkward_dir, tmp_path
):
    def build_dim_players(input_dir):
        columns, records = run_sql(load_sql("dim_players"), input_dir)
        return pd.DataFrame(records, columns=columns)

    model = segments.fit_segments(
        build_modelling_table(scan_events(spark, awkward_dir))
    ).model()
    months, previous, expected = pd.date_range("2024-12", "2025-04", freq="MS"), {}, []
    transitions = [
        (source, target) for source in (None, 0, 1, 2, 3) for target in range(4)
    ]
    for month, cutoff in zip(months, months[1:]):
        events = [
            row for row in awkward.tables()["player_events"] if row["event_ts"] < cutoff
        ]
        add_file(tmp_path / str(month.date()), "player_events", events)
        snapshot = build_dim_players(tmp_path / str(month.date()))
        labels = assign_clusters(
            z_scores(snapshot, build_dim_players(awkward_dir)), np.array(model.centres)
        )
        current = dict(zip(snapshot["player_id"], labels))
        counts = Counter(
            (previous.get(player), cluster) for player, cluster in current.items()
        )
        expected += [
            (month.date(), *transition, counts[transition])
            for transition in transitions
        ]
        previous = current
    assert_same_rows(queries.segment_migration(spark, awkward_dir).collect(), expected)
