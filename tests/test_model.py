"""Over/under model: held-out quality on made-up games whose outcome
depends on one feature, and the output shape on real tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pitchframe.operators import totals
from pitchframe.operators.trailing import FEATURE_COLUMNS
from pitchframe.plans import jobs


def test_learns_a_real_signal(spark):
    """Made-up games: going over is likely when the home starter's
    trailing xBA is high; a quarter of the inputs are missing."""
    rnd = random.Random(7)
    features, results = [], []
    for g in range(1200):
        day = dt.date(2020, 4, 1) + dt.timedelta(days=g // 8)
        x = rnd.uniform(0.15, 0.35)
        row = {c: (rnd.uniform(0.1, 0.4) if rnd.random() > 0.25 else None) for c in FEATURE_COLUMNS}
        row["homeP_xBA_4weeks"] = x
        over = rnd.random() < (0.9 if x > 0.25 else 0.1)
        features.append({"game_pk": g, "game_date": day, "home_team": "AAA", "away_team": "BBB",
                         **row, "open_ou": 8.5, "close_ou": 8.5})
        results.append({"game_pk": g, "total_runs": 10 if over else 7,
                        "result": "over" if over else "under"})
    f = spark.createDataFrame(features)
    r = spark.createDataFrame(results)
    scored = totals.over_under_model(f, r)
    assert scored.count() == 1200
    assert set(x["split"] for x in scored.select("split").distinct().collect()) == {"train", "test"}
    assert totals.held_out_auc(scored) > 0.8
    test = scored.where(F.col("split") == "test")
    acc = test.agg(F.avg(((F.col("p_over") > 0.5).cast("double") == F.col("over"))
                         .cast("double"))).first()[0]
    assert acc > 0.8


def test_runs_on_tables(spark, data_root):
    scored = jobs.over_under_model(spark, f"{data_root}/sf0.001")
    assert scored.columns == ["game_pk", "game_date", "home_team", "away_team", "close_ou",
                              "total_runs", "over", "split", "p_over"]
    bad = scored.where((F.col("p_over") < 0) | (F.col("p_over") > 1)).count()
    assert bad == 0
