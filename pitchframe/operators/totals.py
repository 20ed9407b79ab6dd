"""Probability that a game's total runs go over the closing line.

Training rows are the games with a closing over/under line and a decided
outcome (pushes carry no over/under label). Inputs are the pre-game features
(starter and lineup trailing xBA) and both lines. The split is by time: games
before a cut-off day train the model and later games measure it, so no game
is scored by a model that saw its future. Everything runs on Spark ML:
median imputation, scaling and a regularised logistic regression fit by
distributed tree aggregation; the driver only holds the coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.operators.lines import _FORM, _HOME_LINES, _TOTALS
from pitchframe.operators.trailing import FEATURE_COLUMNS
from pitchframe.session import materialize

LINE_COLUMNS = ["open_ou", "close_ou"]
MODEL_INPUTS = [*FEATURE_COLUMNS, *LINE_COLUMNS]
TRAIN_SHARE = 0.8


def labelled_games(features_with_lines: DataFrame, totals: DataFrame) -> DataFrame:
    """Feature rows joined to outcomes: ``over`` is 1.0 above the closing
    line and 0.0 below it; pushes and games without a line are left out."""
    outcome = (totals.where(F.col("result").isin("over", "under"))
               .select("game_pk", "total_runs",
                       F.when(F.col("result") == "over", 1.0).otherwise(0.0).alias("over")))
    return features_with_lines.join(outcome, "game_pk")


def split_by_day(games: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``split``: 'train' for games on or before the day at the
    ``train_share`` quantile of game days, 'test' after it."""
    cut = games.agg(F.percentile_approx(F.unix_date("game_date"), train_share)).first()[0]
    if cut is None:
        return games.withColumn("split", F.lit("train"))
    return games.withColumn("split", F.when(F.unix_date("game_date") <= F.lit(cut), "train")
                            .otherwise("test"))


def model_pipeline(inputs: list[str] = MODEL_INPUTS, reg: float = 0.05) -> Pipeline:
    filled = [f"{c}_filled" for c in inputs]
    return Pipeline(stages=[
        Imputer(inputCols=inputs, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="over", regParam=reg,
                           elasticNetParam=0.0, maxIter=100),
    ])


def fit_over_under(games: DataFrame, reg: float = 0.05) -> PipelineModel:
    """Fit on the 'train' rows of :func:`split_by_day` output."""
    train = games.where(F.col("split") == "train").select(*MODEL_INPUTS, "over")
    # An input with no value at all in training cannot be imputed; use zero.
    present = train.agg(*[F.count(c).alias(c) for c in MODEL_INPUTS]).first()
    empty = [c for c in MODEL_INPUTS if present[c] == 0]
    return model_pipeline(reg=reg).fit(train.fillna(0.0, subset=empty) if empty else train)


SCORED = ["game_pk", "game_date", "home_team", "away_team", "close_ou", "total_runs", "over", "split"]


def score(model: PipelineModel, games: DataFrame) -> DataFrame:
    """Per game: its split, the outcome and the predicted over probability."""
    return model.transform(games).select(*SCORED, vector_to_array("probability")[1].alias("p_over"))


def held_out_auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve on the test games, None without both classes."""
    test = scored.where(F.col("split") == "test")
    classes = test.agg(F.countDistinct("over")).first()[0]
    if classes < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="p_over", labelCol="over",
                                         metricName="areaUnderROC").evaluate(test)


def over_under_model(features_with_lines: DataFrame, totals: DataFrame,
                     train_share: float = TRAIN_SHARE, reg: float = 0.05) -> DataFrame:
    """Fit the model on earlier games and score every labelled game.

    The labelled games are checkpointed once: the split, the fit (several
    passes) and the scoring all read them. Without such games there is nothing to
    learn and no row."""
    games = split_by_day(materialize(labelled_games(features_with_lines, totals)), train_share)
    if games.isEmpty():
        return games.select(*SCORED, F.lit(None).cast("double").alias("p_over"))
    return score(fit_over_under(games, reg), games)


def feature_relevance(features: DataFrame, totals: DataFrame) -> DataFrame:
    """Per feature column: how strongly it goes with total runs, and with how far
    these were from the closing line. Each feature uses all games that have it.
    A correlation needs two games and two distinct values on either side."""
    games = features.join(totals.select("game_pk", "total_runs", "close_ou"), "game_pk").withColumn(
        "off_line", F.col("total_runs") - F.col("close_ou"))

    def measures(name: str) -> F.Column:
        x, found = F.col(name), [F.lit(name).alias("feature")]
        for y, count, corr in (("total_runs", "games", "corr_total"), ("off_line", "games_with_line", "corr_vs_line")):
            both = x.isNotNull() & F.col(y).isNotNull()
            a, b = F.when(both, x), F.when(both, F.col(y))
            varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
            found += [F.count(a).alias(count), F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(a, b))))
                      .alias(corr)]
        return F.struct(*found)

    return games.agg(F.array(*map(measures, FEATURE_COLUMNS)).alias("f")).select(F.inline("f"))


FEATURE_RELEVANCE_SQL = f"""
WITH {_FORM}, {_HOME_LINES}, {_TOTALS},
u AS (SELECT * FROM gf UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(FEATURE_COLUMNS)}))),
j AS (SELECT feature, x, total_runs AS y, total_runs - close_ou AS z FROM u JOIN gt USING (game_pk))
SELECT feature, count(x) AS games,
       CASE WHEN min(x) < max(x) AND min(y) FILTER (WHERE x IS NOT NULL) < max(y) FILTER (WHERE x IS NOT NULL)
            THEN corr(x, y) END AS corr_total,
       count(x) FILTER (WHERE z IS NOT NULL) AS games_with_line,
       CASE WHEN min(x) FILTER (WHERE z IS NOT NULL) < max(x) FILTER (WHERE z IS NOT NULL)
             AND min(z) FILTER (WHERE x IS NOT NULL) < max(z) FILTER (WHERE x IS NOT NULL)
            THEN corr(x, z) FILTER (WHERE z IS NOT NULL) END AS corr_vs_line
FROM j GROUP BY feature
"""
