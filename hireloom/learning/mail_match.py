"""Match email messages to job applications.

Blocking avoids comparing every message with every job. Message n-grams are joined to the employers and titles of
active jobs, and each match yields the latest application submitted before the message arrived. That leaves a few
candidates per message, even for an employer with a third of all jobs. A logistic regression ranks them.
"""

from __future__ import annotations

import unicodedata

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.sql import (
    array_of,
    with_columns,
    with_columns_no_pushdown,
    literal,
    to_aliased_columns,
    is_in,
    select_columns,
)
from hireloom.functions.text import trim_whitespace
from hireloom.functions.times import parse_timestamp
from hireloom.learning.training import (
    IS_HELD_OUT,
    TrainingResult,
    evaluate_predictions,
    save_and_reload,
    words,
)
from hireloom.operators.grouping import (
    with_join_hint,
    join_null_safe,
    first_per_group,
    has_large_group,
    order_groups,
)
from hireloom.operators.sponsors import normalize_company_name
from hireloom.session import materialize, new_scratch_path, ensure_parallelism
from hireloom.sources.tables import INBOX_MESSAGES, JOBS
from hireloom.vocabulary import ACTIVE_STATUSES

# A message may split or join the words of a name, so all n-grams up to this length are generated. Longer n-grams
# are generated only for lengths that occur in an employer name or job title.
_SHORT_NGRAM_LENGTH = 7
_ACCENTED = "".join(
    char
    for char in map(chr, range(0xE0, 0x180))
    if unicodedata.normalize("NFD", char)[0].isascii()
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", char)[0] for char in _ACCENTED)

_DAYS_SINCE_APPLYING = "(received_at - applied_at) / 86400000"
# Maps each feature expression to its values for a typical positive and negative example, which act as the prior.
_FEATURES = {
    "double(is_spelled_out)": (1.0, 0.0),
    "double(title_key IS NOT NULL)": (1.0, 0.0),
    "length(name_key) / longest_name": (1.0, 0.5),
    "coalesce(length(title_key) / longest_title, 0)": (1.0, 0.0),
    "double(title_key IS NULL AND longest_title IS NOT NULL)": (0.0, 1.0),
    "ln(rivals)": (0.0, 2.0),
    f"double(({_DAYS_SINCE_APPLYING} >= 0) IS NOT TRUE)": (0.0, 1.0),
    f"log1p(greatest({_DAYS_SINCE_APPLYING}, 0) / 30)": (0.3, 0.0),
}


def _normalize_words(text: str) -> str:
    return words(
        f"translate(lower({text}), {literal(_ACCENTED)}, {literal(_UNACCENTED)})"
    )


def _phrase_key(text: str) -> str:
    """Concatenate the normalized words, so that a company name also matches its form in an email domain."""
    return f"array_join({_normalize_words(text)}, '')"


def _candidate_ngrams(active_jobs: DataFrame) -> str:
    """Build an array of the n-grams starting at ``place`` in ``text`` that could be an employer name or job title."""
    sizes = ", ".join(
        f"size({_normalize_words(text)})"
        for text in ("employer", normalize_company_name("employer"), "title")
    )
    long_sizes = (
        select_columns(active_jobs, size=f"explode(array({sizes}))")
        .filter(f"size > {_SHORT_NGRAM_LENGTH}")
        .distinct()
        .collect()
    )
    word_exprs = [
        f"get(text, place + {offset})" for offset in range(_SHORT_NGRAM_LENGTH)
    ]
    short_ngrams = [
        f"concat({', '.join(word_exprs[:size])})"
        for size in range(1, _SHORT_NGRAM_LENGTH + 1)
    ]
    long_ngrams = [
        f"if(place + {n} <= size(text), array_join(slice(text, place + 1, {n}), ''), NULL)"
        for (n,) in long_sizes
    ]
    return f"array({', '.join(short_ngrams + long_ngrams)})"


def _build_job_index(active_jobs: DataFrame) -> DataFrame:
    """Index each job by its employer's full and short name, both with and without the job title."""
    keyed_jobs = with_columns_no_pushdown(
        active_jobs,
        full_name=_phrase_key("employer"),
        short_name=_phrase_key(normalize_company_name("employer")),
        title_phrase=_phrase_key("title"),
    )
    return keyed_jobs.selectExpr(
        "id AS job_id",
        "full_name",
        f"unix_millis({parse_timestamp('applied_at')}) AS applied_at",
        "explode(array_distinct(array(full_name, short_name))) AS name_key",
        "explode(array(title_phrase, NULL)) AS title_key",
    )


def _extract_mentions(
    inbox: DataFrame, job_index: DataFrame, ngrams_expr: str
) -> DataFrame:
    """Pair each known employer in a message with each known title in it, and with a null title."""
    text = _normalize_words(
        "concat_ws(' ', from_address, sender_name, subject, snippet)"
    )
    known_phrases = job_index.selectExpr(
        "stack(2, name_key, true, title_key, false) AS (phrase, is_name)"
    ).distinct()
    mentions = (
        with_columns_no_pushdown(inbox, text=text)
        .selectExpr("id", "received_at", "text", "posexplode(text) AS (place, word)")
        .selectExpr(
            "id AS message_id", "received_at", f"explode({ngrams_expr}) AS phrase"
        )
        .join(with_join_hint(known_phrases, "octet_length(phrase) + 40"), "phrase")
        .groupBy("message_id", "received_at")
        .agg(
            *to_aliased_columns(
                names="collect_set(phrase) FILTER (WHERE is_name)",
                titles="collect_set(phrase) FILTER (WHERE NOT is_name)",
                longest_name="max(length(phrase)) FILTER (WHERE is_name)",
                longest_title="max(length(phrase)) FILTER (WHERE NOT is_name)",
            )
        )
    )
    return mentions.selectExpr(
        "* EXCEPT (names, titles)",
        "explode(names) AS name_key",
        "explode(array_append(titles, string(NULL))) AS title_key",
    )


def find_candidate_jobs(inbox: DataFrame, active_jobs: DataFrame) -> DataFrame:
    """Return candidate matches as ``message_id``, ``job_id`` and ``features``.

    For each employer and title in a message, an as-of join selects the latest application submitted before the
    message, falling back to the earliest application.
    """
    blocking_keys = ["name_key", "title_key"]
    job_struct = "struct(applied_at, job_id, name_key = full_name AS is_spelled_out)"
    job_index = materialize(with_columns(_build_job_index(active_jobs), job=job_struct))
    block_stats = job_index.groupBy(*blocking_keys).agg(
        *to_aliased_columns(rivals="count(*)", first_job="min(job)")
    )
    mentions = materialize(
        join_null_safe(
            _extract_mentions(inbox, job_index, _candidate_ngrams(active_jobs)),
            block_stats,
            blocking_keys,
            "inner",
        )
    )
    timeline = select_columns(
        job_index, *blocking_keys, "job job_id", at="applied_at"
    ).unionByName(with_columns(mentions, at="received_at"), allowMissingColumns=True)
    ordered = order_groups(
        timeline,
        blocking_keys,
        ["at", "message_id", "job_id"],
        has_large_group(timeline, blocking_keys),
    )
    as_of_matches = ordered.last_before("last_job", "job").rows.filter(
        "message_id IS NOT NULL"
    )
    candidates = as_of_matches.selectExpr(
        "* EXCEPT (job_id)", "inline(array(coalesce(last_job, first_job)))"
    )
    return select_columns(
        candidates, "message_id job_id", features=f"array({', '.join(_FEATURES)})"
    )


def fit_match_model(candidates: DataFrame, model_path: str) -> LogisticRegressionModel:
    """Fit on the ``find_candidate_jobs`` rows that have a ``label_job_id``, then save and reload the model."""
    positive_features, negative_features = map(array_of, zip(*_FEATURES.values()))
    priors = candidates.sparkSession.sql(
        f"VALUES ({positive_features}, 1D), ({negative_features}, 0D)"
    )
    train_df = select_columns(
        candidates.filter("label_job_id IS NOT NULL"),
        "features",
        label="double(job_id = label_job_id)",
    )
    examples = train_df.union(priors).withColumn(
        "features", array_to_vector("features")
    )
    return save_and_reload(
        LogisticRegression(maxIter=20, regParam=0.001, tol=1e-4).fit(examples),
        model_path,
    )


def predict_best_matches(
    candidates: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Return the most likely ``job_id`` for each message, with its probability in ``chance``."""
    predictions = model.transform(
        candidates.withColumn("features", array_to_vector("features"))
    )
    probabilities = predictions.select(
        "message_id", "job_id", vector_to_array("probability")[1].alias("chance")
    )
    return first_per_group(probabilities, ["message_id"], ["chance DESC", "job_id"])


def fit_predict_mail_matches(
    inbox: DataFrame, jobs: DataFrame, model_path: str
) -> TrainingResult:
    """Fit on the linked messages that are not held out, save the model, and predict an active job for every message."""
    active_jobs = jobs.filter(is_in("status", ACTIVE_STATUSES))
    normalized_employer = f"lower({trim_whitespace('employer')})"
    messages = join_null_safe(
        select_columns(inbox, "matched_job_id", message_id="id", held_out=IS_HELD_OUT),
        select_columns(
            active_jobs,
            matched_job_id="id",
            label_job_id="id",
            label_employer=normalized_employer,
        ),
        ["matched_job_id"],
    )
    train_labels = select_columns(
        messages.filter("NOT held_out"), "message_id label_job_id"
    )
    candidates = materialize(
        find_candidate_jobs(inbox, active_jobs).join(train_labels, "message_id", "left")
    )
    best_matches = predict_best_matches(
        candidates, fit_match_model(candidates, model_path)
    )
    best_matches = join_null_safe(
        best_matches,
        select_columns(
            active_jobs, job_id="id", predicted_employer=normalized_employer
        ),
        ["job_id"],
    )
    predictions = select_columns(
        messages.join(best_matches, "message_id", "left"),
        "message_id held_out label_job_id",
        predicted_job_id="job_id",
        confidence="int(coalesce(round(100 * chance), 0))",
        is_same_employer="predicted_employer <=> label_employer",
    )
    result = evaluate_predictions(
        "mail match model",
        predictions,
        "label_job_id",
        employer_accuracy="avg(int(is_same_employer))",
        job_accuracy="avg(int(predicted_job_id <=> label_job_id))",
    )
    return TrainingResult(result.predictions.drop("is_same_employer"), result.quality)


def learned_mail_job_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely active application for each inbox message, with a confidence score."""
    inbox = ensure_parallelism(INBOX_MESSAGES.read(spark, data_dir))
    jobs = JOBS.read(spark, data_dir)
    return fit_predict_mail_matches(
        inbox, jobs, new_scratch_path(spark, "mail-match-model")
    ).predictions
