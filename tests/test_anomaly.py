"""Anomaly model: held-out detection of injected spikes.

The market rows are made up for the test: steady coins for training, then a
held-out period where some rows carry a volume spike and a price jump.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

from spikewatch.operators import anomaly

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
SPLIT = T0 + timedelta(days=20)
SCHEMA = "coin_id string, ingested_at timestamp, log_spike double, velocity double, rsi_shift double, log_candle double"


def rows(seed: int):
    rnd = random.Random(seed)
    out, labels = [], {}
    for coin in ("bitcoin", "ethereum", "alpha", "beta"):
        for i in range(30 * 24):
            at = T0 + timedelta(hours=i)
            spike = at >= SPLIT and rnd.random() < 0.03
            vol_ratio = math.exp(rnd.gauss(0, 0.2)) * (rnd.uniform(6, 12) if spike else 1.0)
            vel = rnd.gauss(0, 0.01) + (rnd.choice([-1, 1]) * 0.2 if spike else 0.0)
            rsi = rnd.gauss(0, 8)
            candle = math.log1p(1000 * vol_ratio) if coin in ("bitcoin", "ethereum") else None
            out.append((coin, at, math.log(vol_ratio), vel, rsi, candle))
            if at >= SPLIT:
                labels[(coin, at)] = spike
    return out, labels


def test_injected_spikes_rank_on_top(spark):
    data, labels = rows(11)
    df = spark.createDataFrame(data, SCHEMA)
    per_coin, pooled = anomaly.fit(df, SPLIT)
    scored = anomaly.score(df, per_coin, pooled).where(f"ingested_at >= '{SPLIT.isoformat()}'").collect()
    pos = [r.anomaly_score for r in scored if labels[(r.coin_id, r.ingested_at.replace(tzinfo=timezone.utc))]]
    neg = [r.anomaly_score for r in scored if not labels[(r.coin_id, r.ingested_at.replace(tzinfo=timezone.utc))]]
    assert pos and neg
    # Area under the ROC curve on the held-out period.
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) > 0.97
    flagged = [r for r in scored if r.is_anomaly]
    precision = sum(labels[(r.coin_id, r.ingested_at.replace(tzinfo=timezone.utc))] for r in flagged) / max(len(flagged), 1)
    assert precision > 0.8


def test_new_coin_starts_from_the_pooled_model(spark):
    data, _ = rows(5)
    data.append(("newcoin", SPLIT + timedelta(hours=1), 0.0, 0.0, 0.0, None))
    df = spark.createDataFrame(data, SCHEMA)
    per_coin, pooled = anomaly.fit(df, SPLIT)
    r = anomaly.score(df, per_coin, pooled).where("coin_id = 'newcoin'").collect()[0]
    assert r.own_share == 0 and r.anomaly_score is not None and r.anomaly_score < 1.0


def test_one_more_training_row_moves_scores_little(spark):
    """A coin with a spread of its own; made-up rows."""
    data, _ = rows(5)
    rnd = random.Random(1)
    own = [("newcoin", T0 + timedelta(hours=i), rnd.gauss(2, 0.1), rnd.gauss(0, 0.01), 0.0, None) for i in range(40)]
    probe = ("newcoin", SPLIT + timedelta(hours=1), 3.0, 0.0, 0.0, None)
    scores = []
    for n in range(17, 23):
        df = spark.createDataFrame([*data, *own[:n], probe], SCHEMA)
        scored = anomaly.score(df, *anomaly.fit(df, SPLIT)).where(f"coin_id = 'newcoin' and ingested_at >= '{SPLIT.isoformat()}'")
        scores.append(scored.first().anomaly_score)
    assert max(abs(a / b - 1) for a, b in zip(scores, scores[1:])) < 0.1
