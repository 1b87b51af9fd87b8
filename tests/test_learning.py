"""Evaluate the ML models on held-out labels."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import data_dir
from tests.samples import (
    START_TIME,
    Event,
    clique,
    make_events_df,
    frame,
    make_graph,
    make_dirty_arcs,
    rows,
)
from wedgework.analytics.directed import directed_graph
from wedgework.learning import classifier, embeddings, power_laws, predictions, roles
from wedgework.plans import learning
from wedgework.sources.tables import SCHEMAS

NON_SPAM_ARCS = make_dirty_arcs(size=400)
SPAMMERS = range(2000, 2060)
ARCS = NON_SPAM_ARCS + [
    (v, w) for v in SPAMMERS for w in random.Random(v).sample(range(2, 390), 8)
]
NEIGHBORS = brute_force.neighbors(ARCS)


def area_under_roc(scores_and_labels) -> float:
    scores, labels = map(np.array, zip(*scores_and_labels))
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


@pytest.fixture(scope="module")
def crawl(spark):
    return directed_graph(frame(spark, ARCS))


def test_spam_scores_generalize_without_label_leakage(spark, crawl, tmp_path):
    def train_and_score(model_name, labels):
        labels_df = frame(spark, labels, SCHEMAS["spam_labels"])
        return rows(
            predictions.spam_account_scores(
                crawl, labels_df, str(tmp_path / model_name)
            )
        )

    labels = [(vertex, vertex in SPAMMERS) for vertex in NEIGHBORS] + [
        (2001, False),
        (7, None),
    ]
    scored = train_and_score("model", labels)
    assert [(v, held_out) for v, held_out, _ in scored] == [
        (v, v % 5 == 0) for v in sorted(NEIGHBORS)
    ]
    auc = area_under_roc(
        (score, v in SPAMMERS) for v, held_out, score in scored if held_out
    )
    metrics = classifier.read_model_metrics(spark, str(tmp_path / "model"))
    assert auc > 0.95
    assert metrics["positives"] == 12
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)

    expected_scores = pytest.approx([score for *_, score in scored], abs=1e-9)
    flipped_labels = [
        (v, not is_spam if v % 5 == 0 else is_spam) for v, is_spam in labels
    ]
    assert [
        score for *_, score in train_and_score("flipped", flipped_labels)
    ] == expected_scores
    rescored_df = classifier.score(
        predictions.vertex_features(crawl), str(tmp_path / "model")
    )
    assert [
        score for _, score in rows(rescored_df.select("id", "score"))
    ] == expected_scores


def test_link_prediction_scores_pairs_with_common_neighbors_higher(
    spark, crawl, tmp_path
):
    rng = random.Random(3)
    pairs = [
        (v, v + rng.choice([1, 2, 50, 90])) for v in rng.choices(range(2, 300), k=600)
    ]
    labels = [
        (n, *pair, len(NEIGHBORS[pair[0]] & NEIGHBORS[pair[1]]) > 1)
        for n, pair in enumerate(pairs)
    ]
    corner_cases = [(600, 5, 5, True), (601, 404404, 5, None), (602, None, 5, True)]
    labels_df = frame(spark, labels + corner_cases, SCHEMAS["pair_labels"])
    scored = rows(
        predictions.link_prediction(crawl, labels_df, str(tmp_path / "model"))
    )
    assert [pair_id for pair_id, _, _ in scored] == list(range(602))
    assert (
        area_under_roc((s, labels[n][3]) for n, held_out, s in scored[:600] if held_out)
        > 0.95
    )

    flipped_labels = [
        (n, a, b, accepted != (n % 5 == 0)) for n, a, b, accepted in labels
    ]
    labels_df = frame(spark, flipped_labels + corner_cases, SCHEMAS["pair_labels"])
    rescored = rows(
        predictions.link_prediction(crawl, labels_df, str(tmp_path / "flipped"))
    )
    assert [row[2] for row in rescored] == pytest.approx(
        [row[2] for row in scored], abs=1e-9
    )


def test_unfollow_prediction_scores_arcs_without_common_neighbors_higher(
    spark, crawl, tmp_path
):
    arcs = sorted({(a, b) for a, b in ARCS if None not in (a, b) and a != b})
    unfollowed = {(a, b) for a, b in arcs if not NEIGHBORS[a] & NEIGHBORS[b]}
    events = [
        Event(n, *arc, "remove", None, START_TIME)
        for n, arc in enumerate([*unfollowed, (None, 1)])
    ]
    model_path = str(tmp_path / "model")
    scored = rows(
        predictions.unfollow_prediction(
            crawl, make_events_df(spark, events * 2), model_path
        )
    )
    assert [row[:4] for row in scored] == [
        (*arc, arc[0] % 5 == 0, arc in unfollowed) for arc in arcs
    ]
    assert area_under_roc((row[4], row[3]) for row in scored if row[2]) > 0.95

    train_events_df = make_events_df(
        spark, [event for event in events if event.src and event.src % 5]
    )
    rescored = rows(
        predictions.unfollow_prediction(
            crawl, train_events_df, str(tmp_path / "others")
        )
    )
    assert [row[4] for row in rescored] == pytest.approx(
        [row[4] for row in scored], abs=1e-9
    )


@pytest.mark.parametrize(
    ("query", "bar"),
    [
        (learning.spam_account_scores, 0.75),
        (learning.link_prediction, 0.7),
        (learning.unfollow_prediction, 0.58),
    ],
)
def test_held_out_auc_exceeds_threshold_on_shared_tables(spark, tmp_path, query, bar):
    query(spark, data_dir("sf0.01"), str(tmp_path / "model"))
    assert (
        classifier.read_model_metrics(spark, str(tmp_path / "model"))["area_under_roc"]
        > bar
    )


def test_roles_explain_most_of_the_variance(spark, crawl, tmp_path):
    assignments = rows(roles.vertex_roles(crawl, str(tmp_path / "roles")))
    _, degree, triangles, role = (np.array(column) for column in zip(*assignments))
    assert len({row[1:3] for row in assignments}) == len(
        {row[1:] for row in assignments}
    )
    clustering = 2 * triangles / np.maximum(degree * (degree - 1), 1)
    features = np.column_stack([np.log(degree), np.log1p(triangles), clustering])

    within_cluster_sse = 0
    for role_id, size, *centroid in rows(spark.read.parquet(str(tmp_path / "roles"))):
        members = features[role == role_id]
        assert (size, centroid) == (len(members), pytest.approx(members.mean(axis=0)))
        within_cluster_sse += (((members - centroid) / features.std(axis=0)) ** 2).sum()
    assert within_cluster_sse / features.size < 0.3


def test_models_fit_when_all_vertices_have_identical_features(spark, tmp_path):
    complete_graph = make_graph(spark, clique(range(7)))
    assert {
        row[3]
        for row in rows(roles.vertex_roles(complete_graph, str(tmp_path / "roles")))
    } == {0}
    assert [
        row[4] for row in rows(power_laws.triangle_outliers(complete_graph))
    ] == pytest.approx([1.0] * 7)


# Every triangle in the windmill graph and every edge in the book graph contains a hub vertex.
WINDMILL_GRAPH_ARCS = [
    (vertex, neighbor) for vertex in range(300) for neighbor in (-1, vertex ^ 1)
]
BOOK_GRAPH_ARCS = [
    (-1, -2),
    *((vertex, hub) for vertex in range(300) for hub in (-1, -2)),
]


@pytest.mark.parametrize(
    "arcs",
    [ARCS, WINDMILL_GRAPH_ARCS, BOOK_GRAPH_ARCS],
    ids=["circles", "windmill", "book"],
)
def test_embeddings_are_more_similar_for_vertices_sharing_a_triangle(spark, arcs):
    embedding_rows = rows(embeddings.triangle_embeddings(make_graph(spark, arcs)))
    vectors = {vertex: np.array(vector) for vertex, vector in embedding_rows}
    triangle_neighbors = brute_force.neighbors(
        e for t in brute_force.triangles(arcs) for e in clique(t)
    )
    assert vectors.keys() == triangle_neighbors.keys()
    assert all(v.shape == (32,) and v @ v == pytest.approx(1) for v in vectors.values())
    rng, ranked_correctly = random.Random(4), []
    for vertex, positives in triangle_neighbors.items():
        negatives = sorted(vectors.keys() - positives - {vertex})
        for positive in positives if negatives else ():
            ranked_correctly.append(
                vectors[vertex] @ (vectors[positive] - vectors[rng.choice(negatives)])
                > 0
            )
    assert np.mean(ranked_correctly) > 0.85
