"""Classify emails by application stage using naive Bayes on the subject and snippet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.sql import (
    array_of,
    literal,
    to_aliased_columns,
    only,
    select_columns,
    struct_of,
)
from hireloom.learning.training import (
    IS_HELD_OUT,
    TrainingResult,
    evaluate_predictions,
    tokenize_fields,
)
from hireloom.operators.grouping import with_join_hint
from hireloom.session import materialize, new_scratch_path, ensure_parallelism
from hireloom.sources.tables import INBOX_MESSAGES
from hireloom.vocabulary import STAGE_TARGETS

LABEL = only("classification_label", STAGE_TARGETS)
# An empty token is appended to every message; its weights encode the class priors.
_TOKENS = f"array_append({tokenize_fields('snippet', 'subject')}, '')"
_SMOOTHING = 0.5


def fit_stage_model(messages: DataFrame, model_path: str) -> DataFrame:
    """Fit on ``messages(subject, snippet, label)``, then save and reload the model.

    The model holds each token's per-class log-likelihoods in ``evidence``. It is stored as a table, so the
    vocabulary size is not limited.
    """
    tokens = select_columns(
        messages.filter("label IS NOT NULL"), "label", token=f"explode({_TOKENS})"
    )
    empty_token_row = messages.sparkSession.sql("SELECT string(NULL), ''")
    count_exprs = {target: f"count_if(label = '{target}')" for target in STAGE_TARGETS}
    counts = materialize(
        tokens.union(empty_token_row)
        .groupBy("token")
        .agg(*to_aliased_columns(**count_exprs))
    )
    totals = counts.selectExpr(
        *(f"sum({target} + {_SMOOTHING}D)" for target in STAGE_TARGETS)
    ).first()
    log_likelihoods = [
        f"ln({target} + {_SMOOTHING}D) - if(token = '', 0, ln({literal(total)}))"
        for target, total in zip(STAGE_TARGETS, totals)
    ]
    model = select_columns(
        counts, "token", evidence=f"array({', '.join(log_likelihoods)})"
    )
    model.write.parquet(model_path)
    return messages.sparkSession.read.schema(model.schema).parquet(model_path)


def predict_stages(
    messages: DataFrame, model: DataFrame, *key_columns: str
) -> DataFrame:
    """Return ``key_columns`` and the ``predicted`` stage target. The keys must uniquely identify a message."""
    tokens = select_columns(messages, *key_columns, token=f"explode({_TOKENS})")
    weighted_tokens = tokens.join(with_join_hint(model, "length(token) + 160"), "token")
    scores = ", ".join(
        struct_of(score=f"round(sum(evidence[{index}]), 6)", place=str(-index))
        for index in range(len(STAGE_TARGETS))
    )
    return weighted_tokens.groupBy(*key_columns).agg(
        *to_aliased_columns(
            predicted=f"{array_of(STAGE_TARGETS)}[-greatest({scores}).place]"
        )
    )


def fit_predict_mail_stages(inbox: DataFrame, model_path: str) -> TrainingResult:
    """Fit on the routed messages that are not held out, save the model, and classify the whole inbox."""
    messages = select_columns(
        inbox, "subject snippet", message_id="id", held_out=IS_HELD_OUT, label=LABEL
    )
    model = fit_stage_model(messages.filter("NOT held_out"), model_path)
    priors = model.filter("token = ''").first().evidence
    return evaluate_predictions(
        "mail stage model",
        predict_stages(messages, model, "message_id", "held_out", "label"),
        "label",
        accuracy="avg(int(predicted = label))",
        baseline_accuracy=f"avg(int(label = {literal(STAGE_TARGETS[priors.index(max(priors))])}))",
    )


def learned_mail_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted stage target for each inbox message alongside its stored label, if any."""
    inbox = ensure_parallelism(INBOX_MESSAGES.read(spark, data_dir))
    return fit_predict_mail_stages(
        inbox, new_scratch_path(spark, "mail-stage-model")
    ).predictions
