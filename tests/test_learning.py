import pytest
from pyspark.ml.regression import LinearRegression

from hireloom.functions.sql import with_columns
from hireloom.learning.mail_match import fit_predict_mail_matches
from hireloom.learning.mail_routing import learned_inbox_sync
from hireloom.learning.mail_stage import fit_predict_mail_stages
from hireloom.learning.suitability import (
    fit_bag_of_words_lasso,
    fit_predict_suitability,
    load_model_scorer,
)
from hireloom.learning.training import IS_HELD_OUT
from hireloom.plans.jobs import score_unscored_jobs
from hireloom.sources.store import Store
from hireloom.sources.tables import INBOX_MESSAGES, JOBS
from tests.support import values


@pytest.fixture
def data_dir(test_data) -> str:
    return str(test_data / "sf0.01")


def mask_held_out_labels(df, label_col: str):
    return with_columns(
        df, **{label_col: f"if({IS_HELD_OUT}, NULL, {label_col})"}
    ).repartition(3)


def test_suitability_model_beats_mean_baseline_without_label_leakage(
    spark, data_dir, tmp_path
):
    jobs_df = JOBS.read(spark, data_dir)
    result = fit_predict_suitability(jobs_df, str(tmp_path / "model"))
    assert (
        result.quality["mean_absolute_error"] < 0.6 * result.quality["baseline_error"]
    )
    masked_result = fit_predict_suitability(
        mask_held_out_labels(jobs_df, "suitability_score"), str(tmp_path / "blind")
    )
    assert values(masked_result.predictions, "job_id predicted") == values(
        result.predictions, "job_id predicted"
    )

    scored_df = score_unscored_jobs(
        Store.sandbox(spark, data_dir), load_model_scorer(str(tmp_path / "model"))
    )
    assert set(values(scored_df, "method")) == {"model"}


def test_lasso_selects_all_informative_features_in_logarithmically_many_passes(
    spark, monkeypatch
):
    feature_counts = []
    original_fit = LinearRegression.fit

    def fit_spy(estimator, df):
        feature_counts.append((model := original_fit(estimator, df)).numFeatures)
        return model

    monkeypatch.setattr(LinearRegression, "fit", fit_spy)
    monkeypatch.setattr("hireloom.learning.suitability._WORDS_ADMITTED_FIRST", 2)
    label_expr = "if(id % 2 = 0, 100D, -100D)"
    train_df = with_columns(
        spark.range(0, 3_200, 1, 1),
        tokens="array(string(id % 64))",
        label=label_expr,
        weight="1D",
    )
    assert (
        fit_bag_of_words_lasso(train_df, 3_200, 0.0)
        .stages[-1]
        .coefficients.numNonzeros()
        == 64
    )
    assert feature_counts[0] == 2 and len(feature_counts) <= 6


def test_mail_stage_model_beats_majority_class_baseline_without_label_leakage(
    spark, data_dir, tmp_path
):
    inbox_df = INBOX_MESSAGES.read(spark, data_dir)
    result = fit_predict_mail_stages(inbox_df, str(tmp_path / "model"))
    assert result.quality["accuracy"] > result.quality["baseline_accuracy"] + 0.3
    masked_result = fit_predict_mail_stages(
        mask_held_out_labels(inbox_df, "classification_label"), str(tmp_path / "blind")
    )
    assert values(masked_result.predictions, "message_id predicted") == values(
        result.predictions, "message_id predicted"
    )


def test_mail_match_model_links_messages_to_jobs_without_label_leakage(
    spark, data_dir, tmp_path
):
    inbox_df = INBOX_MESSAGES.read(spark, data_dir)
    jobs_df = JOBS.read(spark, data_dir)
    result = fit_predict_mail_matches(inbox_df, jobs_df, str(tmp_path / "model"))
    assert result.quality["employer_accuracy"] > 0.8
    assert result.quality["job_accuracy"] > 0.6
    masked_result = fit_predict_mail_matches(
        mask_held_out_labels(inbox_df, "matched_job_id"),
        jobs_df,
        str(tmp_path / "blind"),
    )
    columns = "message_id predicted_job_id confidence"
    assert values(masked_result.predictions, columns) == values(
        result.predictions, columns
    )


def test_model_based_mail_routing_mostly_agrees_with_external_classifier(
    spark, data_dir
):
    is_correct = "int(predicted_job_id <=> label_job_id)"
    stage_accuracy, job_accuracy, auto_link_accuracy, auto_link_rate = (
        learned_inbox_sync(spark, data_dir)
        .selectExpr(
            "avg(int(stage_target = label_stage))",
            f"avg({is_correct}) FILTER (WHERE label_job_id IS NOT NULL)",
            f"avg({is_correct}) FILTER (WHERE label_job_id IS NOT NULL AND processing_status = 'auto_linked')",
            "avg(int(processing_status = 'auto_linked'))",
        )
        .first()
    )
    assert (
        stage_accuracy > 0.85
        and job_accuracy > 0.6
        and auto_link_accuracy > 0.85
        and auto_link_rate > 0.2
    )
