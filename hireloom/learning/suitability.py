"""Predict the external model's suitability score from listing text using bag-of-words lasso regression."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.numbers import finite_or_null, nan_to_null
from hireloom.functions.sql import (
    with_columns,
    literal,
    to_aliased_columns,
    select_columns,
)
from hireloom.functions.text import non_blank
from hireloom.learning.training import (
    IS_HELD_OUT,
    PRIOR_WEIGHT,
    TrainingResult,
    evaluate_predictions,
    tokenize_fields,
    save_and_reload,
)
from hireloom.operators.scoring import Scorer
from hireloom.session import materialize, new_scratch_path, ensure_parallelism
from hireloom.sources.tables import JOBS

_TOKENS = f"""array_append({tokenize_fields("job_description", "title", "skills", "employer", "location")},
    if({non_blank("salary")} IS NULL, 'salary:missing', 'salary:stated'))"""
_PREDICTED = "round(greatest(0D, least(100D, prediction)), 2)"
# Approximate score noise between similar listings. Words with an effect indistinguishable from it get zero weight.
_NOISE_POINTS = 4
_WORDS_ADMITTED_FIRST = 256


def fit_predict_suitability(jobs: DataFrame, model_path: str) -> TrainingResult:
    """Fit on the scored jobs that are not held out, save the model, and predict a score for every job."""
    label = nan_to_null("suitability_score")
    examples = materialize(
        select_columns(
            jobs, job_id="id", held_out=IS_HELD_OUT, label=label, tokens=_TOKENS
        )
    )
    prior = jobs.sparkSession.sql(
        f"SELECT array('salary:missing'), 50D, {literal(PRIOR_WEIGHT)}"
    )
    labelled = examples.filter(
        f"NOT held_out AND {finite_or_null('label')} IS NOT NULL"
    )
    train_df = select_columns(labelled, "tokens label", weight="1D").union(prior)
    n_rows, label_mean = train_df.selectExpr(
        "count(*)", "sum(label * weight) / sum(weight)"
    ).first()
    model = save_and_reload(
        fit_bag_of_words_lasso(train_df, n_rows, label_mean), model_path
    )
    return evaluate_predictions(
        "suitability model",
        select_columns(
            model.transform(examples), "job_id held_out label", predicted=_PREDICTED
        ),
        "label",
        mean_absolute_error="avg(abs(label - predicted))",
        baseline_error=f"avg(abs(label - {literal(label_mean)}))",
    )


def fit_bag_of_words_lasso(
    train_df: DataFrame, n_rows: int, label_mean: float
) -> PipelineModel:
    """Fit a lasso regression of ``label`` on every word in ``tokens``, given the row count and mean label.

    Uses an active-set method: a word can only have a nonzero coefficient if its correlation with the residuals
    exceeds the penalty. Each iteration fits the active set, checks all words against the residuals, and adds the
    strongest violators until none remain. This gives the exact solution for the full vocabulary, regardless of size.
    The set at least doubles while there are enough violators, so the iteration count is logarithmic in its final size.
    """
    n_words = train_df.selectExpr("explode(tokens)").distinct().count()
    penalty = _NOISE_POINTS * math.sqrt(2 * math.log(n_words + 1) / n_rows)
    regression = LinearRegression(
        weightCol="weight",
        elasticNetParam=1.0,
        regParam=penalty,
        tol=1e-12,
        maxIter=1000,
    )
    correlation_expr = f"round(abs(try_divide(sum((label - prediction) * weight), sqrt(count(*) * ({n_rows}D - count(*))))), 6)"

    active_words, model, predictions = (
        [],
        None,
        with_columns(train_df, prediction=literal(label_mean)),
    )
    while True:
        correlations = (
            predictions.selectExpr("*", "explode(tokens) AS word")
            .groupBy("word")
            .agg(*to_aliased_columns(pull=correlation_expr))
        )
        candidates = correlations.filter(f"pull > {literal(penalty)}").orderBy(
            ["pull", "word"], ascending=[False, True]
        )
        new_words = {
            row.word
            for row in candidates.take(2 * len(active_words) + _WORDS_ADMITTED_FIRST)
        } - set(active_words)
        if model is not None and not new_words:
            return model
        active_words = sorted([*active_words, *new_words])
        vectorizer = CountVectorizerModel.from_vocabulary(
            active_words or [""], inputCol="tokens", outputCol="features"
        )
        model = PipelineModel(
            [vectorizer, regression.fit(vectorizer.transform(train_df))]
        )
        predictions = model.transform(train_df)


def load_model_scorer(model_path: str) -> Scorer:
    """Wrap a saved model as a scorer for a scoring or discovery run."""

    def score(jobs: DataFrame) -> DataFrame:
        predictions = PipelineModel.load(model_path).transform(
            with_columns(jobs, tokens=_TOKENS)
        )
        return select_columns(
            predictions,
            *jobs.columns,
            model_score=_PREDICTED,
            model_reason="'Predicted from earlier scores.'",
        )

    return score


def learned_suitability_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted suitability score for each job alongside its stored score, if any."""
    return fit_predict_suitability(
        ensure_parallelism(JOBS.read(spark, data_dir)),
        new_scratch_path(spark, "suitability-model"),
    ).predictions
