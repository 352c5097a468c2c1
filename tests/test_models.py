"""Model jobs against brute-force results computed in the test."""

import math

import numpy as np
import pytest

from carousel_analytics.operators import models
from carousel_analytics.plans import features
from carousel_analytics.plans import models as model_jobs
from tests.helpers import duck


def _newton_logistic(x, y, iters=100):
    X = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ beta))
        g = X.T @ (y - p)
        h = X.T @ (X * (p * (1 - p))[:, None])
        step = np.linalg.solve(h, g)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


@pytest.fixture(scope="module")
def feature_rows(sf01):
    con = duck(sf01)
    train = np.array(con.execute(features.CAROUSEL_FEATURES_SQL).fetchall(), dtype=object)
    test = np.array(con.execute(features.features_sql("2025-04-15")).fetchall(), dtype=object)
    return train, test


def _xy(rows):
    x = rows[:, 5:9].astype(float)
    y = rows[:, 4].astype(float)
    return x, y


def test_tap_model_coefficients_match_newton(spark, sf01, feature_rows):
    train, _ = feature_rows
    x, y = _xy(train)
    beta = _newton_logistic(x, y)
    got = {r.term: r.coefficient for r in model_jobs.run_tap_model_coefficients(spark, sf01).collect()}
    names = ["intercept"] + models.TAP_MODEL_INPUTS
    for name, want in zip(names, beta):
        assert abs(got[name] - want) <= max(1e-3 * abs(want), 1e-6), (name, got[name], want)


def test_tap_model_scores_and_evaluation(spark, sf01, feature_rows):
    train, test = feature_rows
    beta = _newton_logistic(*_xy(train))
    scored = model_jobs.run_tap_model_scores(spark, sf01).collect()
    assert len(scored) == len(test)
    for r in scored[:500]:
        z = beta[0] + beta[1] * r.q_prints_past + beta[2] * r.q_taps_past + beta[3] * r.q_pays_past + beta[4] * float(r.sum_pays_past)
        assert abs(r.p_tap - 1 / (1 + math.exp(-z))) <= 1e-3 * r.p_tap
    ev = model_jobs.run_tap_model_evaluation(spark, sf01).first()
    y = np.array([r.bol_tap_same_day for r in scored], dtype=float)
    p = np.array([r.p_tap for r in scored])
    pos, neg = p[y == 1], p[y == 0]
    order = np.sort(neg)
    below = np.searchsorted(order, pos, side="left")
    ties = np.searchsorted(order, pos, side="right") - below
    auc = (below.sum() + 0.5 * ties.sum()) / (len(pos) * len(neg))
    assert ev.n_rows == len(y) and ev.n_positive == int(y.sum())
    assert abs(ev.auc - auc) < 1e-6
    ll = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    assert abs(ev.log_loss - ll) < 1e-6
    assert abs(ev.base_rate - y.mean()) < 1e-12


def test_position_bias_is_stationary(spark, sf01):
    from carousel_analytics.sources.tables import read_sources

    prints, taps = read_sources(spark, sf01, "prints", "taps")
    cells = [(r.position, r.value_prop, r.n, r.tapped) for r in models.examination_cells(prints, taps).collect()]
    df = model_jobs.run_position_bias_em(spark, sf01)
    rows = df.collect()
    theta = {int(r.name): r.value for r in rows if r.kind == "position"}
    alpha = {r.name: r.value for r in rows if r.kind == "offer"}
    assert theta[0] == 1.0
    tapped = {c[1] for c in cells if c[3] > 0}
    assert all(0 < v <= 1 for v in theta.values())
    assert all(0 < v <= 1 if offer in tapped else v == 0 for offer, v in alpha.items())
    n_total = sum(c[2] for c in cells)
    assert models.position_bias_loglik_gradient(cells, theta, alpha) <= 1e-4 * n_total


CELLS = "position long, value_prop string, n long, tapped long"


def test_fit_position_bias_recovers_known_parameters(spark):
    # Made-up parameters; expected counts are generated exactly from them.
    theta = {0: 1.0, 1: 0.6, 2: 0.3, 3: 1.0, 4: 0.0}
    alpha = {"a": 0.5, "b": 0.2, "c": 0.8, "never tapped": 0.0}
    cells = [(s, o, 100000, int(round(100000 * theta[s] * alpha[o]))) for s in theta for o in alpha]
    got = {(r.kind, r.name): r.value for r in models.fit_position_bias(spark.createDataFrame(cells, CELLS)).collect()}
    assert len(got) == len(theta) + len(alpha)
    for s in theta:
        assert abs(got["position", str(s)] - theta[s]) <= 1e-3 * theta[s]
    for o in alpha:
        assert abs(got["offer", o] - alpha[o]) <= 1e-3 * alpha[o]


def test_fit_position_bias_says_when_it_has_not_settled(spark):
    cells = spark.createDataFrame([(0, "a", 10, 5), (1, "a", 10, 1)], CELLS)
    with pytest.raises(RuntimeError):
        models.fit_position_bias(cells, max_steps=1)
    assert models.fit_position_bias(cells.limit(0)).count() == 0


def test_offer_affinity_ranks_untapped_shown_offers(spark, odd_dir):
    recs = model_jobs.run_offer_affinity_factors(spark, odd_dir)
    con = duck(odd_dir)
    tapped = set(con.execute("SELECT DISTINCT user_id, event_data.value_prop FROM taps").fetchall())
    shown = set(con.execute("SELECT DISTINCT user_id, event_data.value_prop FROM prints").fetchall())
    rows = recs.collect()
    assert rows
    for r in rows:
        assert (r.user_id, r.value_prop) not in tapped
        assert (r.user_id, r.value_prop) in shown
        assert 1 <= r.rank <= 3
    # Every user who was shown an offer that somebody tapped, but not they, gets a ranking.
    known = {o for u, o in tapped if u is not None and o is not None}
    assert {r.user_id for r in rows} == {u for u, o in shown - tapped if u is not None and o in known}


def test_user_segments_cover_every_user_once(spark, odd_dir):
    seg = model_jobs.run_user_segments(spark, odd_dir)
    rows = seg.collect()
    ids = [r.user_id for r in rows]
    assert len(ids) == len(set(ids))
    con = duck(odd_dir)
    users = set(
        u for (u,) in con.execute(
            "SELECT user_id FROM prints UNION SELECT user_id FROM taps UNION SELECT user_id FROM pays"
        ).fetchall() if u is not None
    )
    assert set(ids) == users
    assert {r.segment for r in rows} <= set(range(5))


def test_offer_affinity_beats_chance_on_held_out_taps(spark, sf01):
    from pyspark.sql import functions as F

    from carousel_analytics.sources.tables import read_sources

    taps, prints = read_sources(spark, sf01, "taps", "prints")
    pair = F.xxhash64(F.col("user_id"), F.col("event_data.value_prop"))
    held = F.pmod(pair, F.lit(5)) == 0
    train = taps.where(~held | F.col("user_id").isNull() | F.col("event_data.value_prop").isNull())
    test_pairs = {
        (r.user_id, r.value_prop)
        for r in taps.where(held).select("user_id", F.col("event_data.value_prop").alias("value_prop")).collect()
    }
    trained = {
        (r.user_id, r.value_prop)
        for r in train.select("user_id", F.col("event_data.value_prop").alias("value_prop")).distinct().collect()
    }
    test_pairs -= trained
    recs = models.offer_affinity(train, prints).collect()
    top = {(r.user_id, r.value_prop) for r in recs}
    users = {u for u, _ in test_pairs}
    candidates = {}
    shown = prints.select("user_id", F.col("event_data.value_prop").alias("value_prop")).distinct().collect()
    for r in shown:
        if r.user_id in users and (r.user_id, r.value_prop) not in trained:
            candidates.setdefault(r.user_id, set()).add(r.value_prop)
    ranked_users = {u for u, _ in top}
    hits, expected = 0, 0.0
    for u, vp in test_pairs:
        if u in ranked_users and vp in candidates.get(u, ()):
            hits += (u, vp) in top
            expected += min(3, len(candidates[u])) / len(candidates[u])
    # Chance hits are a sum of Bernoulli draws; demand three standard deviations above it.
    assert expected > 20
    assert hits > expected + 3 * math.sqrt(expected), (hits, expected)


def test_user_segments_are_compact_groups(spark, odd_dir):
    """Each user's activity profile is closer to its own segment's mean than to the others'
    on average (k-means assigns every point to its nearest centre)."""
    rows = model_jobs.run_user_segments(spark, odd_dir).collect()
    feats = np.array(
        [
            [math.log1p(r.n_prints), math.log1p(r.n_taps), math.log1p(r.n_pays), math.log1p(r.n_offers),
             math.copysign(math.log1p(abs(r.pay_total)), r.pay_total), (r.n_taps / r.n_prints) if r.n_prints else 0.0]
            for r in rows
        ]
    )
    std = feats.std(axis=0)
    std[std == 0] = 1.0
    z = (feats - feats.mean(axis=0)) / std
    seg = np.array([r.segment for r in rows])
    centres = {s: z[seg == s].mean(axis=0) for s in set(seg)}
    own = np.mean([np.linalg.norm(z[i] - centres[seg[i]]) for i in range(len(z))])
    other = np.mean([min(np.linalg.norm(z[i] - c) for s, c in centres.items() if s != seg[i]) for i in range(len(z))])
    assert own < other
