"""Classifiers for inbox sync: one trained on stored messages, and one that calls a user-supplied model."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.arrow import apply_row_udf
from hireloom.functions.sql import (
    with_columns,
    to_aliased_columns,
    is_in,
    only,
    select_columns,
    struct_of,
)
from hireloom.learning import mail_match, mail_stage
from hireloom.operators.grouping import join_null_safe
from hireloom.operators.inbox import MESSAGE_KEY
from hireloom.operators.mail import Classifier, stage_for_target
from hireloom.plans.inbox import sync_inbox
from hireloom.session import (
    materialize,
    run_concurrently,
    new_scratch_path,
    ensure_parallelism,
)
from hireloom.sources.store import Store
from hireloom.sources.tables import INBOX_MESSAGES, JOBS, MAIL_FETCHES
from hireloom.vocabulary import ACTIVE_STATUSES, STAGE_TARGETS

_IS_ACTIVE = is_in("status", ACTIVE_STATUSES)
_REPLY_FIELDS = {
    "job_id": str,
    "confidence": float,
    "stage_target": str,
    "is_relevant": bool,
}
_REPLY_SCHEMA = "STRUCT<job_id: STRING, confidence: DOUBLE, stage_target: STRING, is_relevant: BOOLEAN>"


def make_function_classifier(
    predict_fn: Callable[[str, list[dict]], dict],
) -> Classifier:
    """Build a classifier that calls ``predict_fn(text, candidates)`` on the executors.

    The candidates are the active jobs that could match the message, each with ``id``, ``employer`` and ``title``.
    The response may contain ``job_id``, ``confidence``, ``stage_target`` and ``is_relevant``. If the call raises,
    the error is logged and the response for that message is null.
    """

    def predict_or_none(text: str, candidates: list[dict] | None) -> dict | None:
        try:
            response = predict_fn(text, candidates or [])
            return {
                key: convert(response[key])
                for key, convert in _REPLY_FIELDS.items()
                if response.get(key) is not None
            }
        except Exception:
            logging.getLogger(__name__).exception("the mail classifier failed")
            return None

    def classify(emails: DataFrame, active_jobs: DataFrame) -> DataFrame:
        messages = _to_inbox_schema(emails, "classifier_input")
        candidates = mail_match.find_candidate_jobs(messages, active_jobs)
        candidate_details = join_null_safe(
            candidates,
            select_columns(active_jobs, job_id="id", job="struct(id, employer, title)"),
            ["job_id"],
        )
        jobs_per_message = candidate_details.groupBy("message_id").agg(
            *to_aliased_columns(jobs="sort_array(collect_set(job))")
        )
        model_inputs = messages.join(
            jobs_per_message.withColumnRenamed("message_id", "id"), "id", "left"
        )
        response = apply_row_udf(
            predict_or_none, _REPLY_SCHEMA, "classifier_input", "jobs", is_pure=False
        )
        return model_inputs.select(
            model_inputs["id"].alias("seq"), response.alias("router")
        )

    return classify


def train_mail_classifier(inbox: DataFrame, model_dir: str) -> Classifier:
    """Build a classifier that fits stage and match models on the stored ``inbox`` and saves them in a new directory."""

    def train_match_model(active_jobs: DataFrame) -> LogisticRegressionModel:
        linked_messages = join_null_safe(
            inbox,
            select_columns(active_jobs, matched_job_id="id"),
            ["matched_job_id"],
            "left_semi",
        )
        labels = select_columns(
            linked_messages, message_id="id", label_job_id="matched_job_id"
        )
        candidates = materialize(
            mail_match.find_candidate_jobs(linked_messages, active_jobs).join(
                labels, "message_id"
            )
        )
        return mail_match.fit_match_model(candidates, f"{model_dir}/matches")

    def classify(emails: DataFrame, active_jobs: DataFrame) -> DataFrame:
        messages = _to_inbox_schema(emails)
        stage_model, match_model, candidates = run_concurrently(
            emails.sparkSession,
            [
                lambda: mail_stage.fit_stage_model(
                    with_columns(inbox, label=mail_stage.LABEL), f"{model_dir}/stages"
                ),
                lambda: train_match_model(active_jobs),
                lambda: mail_match.find_candidate_jobs(messages, active_jobs),
            ],
        )
        best_matches = mail_match.predict_best_matches(
            candidates, match_model
        ).withColumnRenamed("message_id", "id")
        response = struct_of(
            job_id="job_id",
            confidence="coalesce(100 * chance, 0)",
            stage_target="predicted",
            is_relevant="predicted != 'no_change' OR job_id IS NOT NULL",
        )
        stage_predictions = mail_stage.predict_stages(messages, stage_model, "id")
        return select_columns(
            stage_predictions.join(best_matches, "id", "left"),
            seq="id",
            router=response,
        )

    return classify


def sync_with_learned_classifier(store: Store, fetches: DataFrame) -> DataFrame:
    """Run ``sync_inbox`` with a classifier trained on the store's inbox."""
    classifier = train_mail_classifier(
        ensure_parallelism(store.read(INBOX_MESSAGES)),
        new_scratch_path(store.spark, "mail-models"),
    )
    return sync_inbox(store, fetches, classifier=classifier)


def learned_inbox_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync with the trained classifier and return the inserted messages alongside the external classifier's labels."""
    store = Store.sandbox(spark, data_dir)
    fetches = store.read(MAIL_FETCHES)
    active_jobs = store.read(JOBS).filter(_IS_ACTIVE)
    external_predictions = select_columns(
        fetches,
        "seq router.job_id",
        label_stage=only("router.stage_target", STAGE_TARGETS),
    )
    labels = join_null_safe(
        external_predictions,
        select_columns(active_jobs, job_id="id", label_job_id="id"),
        ["job_id"],
    )
    inserted = with_columns(
        sync_with_learned_classifier(store, ensure_parallelism(fetches))
        .filter("is_new")
        .join(labels, "seq"),
        predicted_job_id="router.job_id",
        stage_target="classification_label",
        is_relevant="router.is_relevant",
        to_stage=stage_for_target("classification_label"),
    )
    return select_columns(
        inserted,
        *MESSAGE_KEY,
        "seq label_job_id label_stage predicted_job_id match_confidence stage_target is_relevant",
        "processing_status matched_job_id to_stage",
    )


def _to_inbox_schema(emails: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert fetched emails to the inbox schema, appending the full body to ``snippet``."""
    columns = "from_address sender_name subject received_at"
    return materialize(
        select_columns(
            emails,
            columns,
            *extra_columns,
            id="seq",
            snippet="concat_ws(' ', snippet, body)",
        )
    )
