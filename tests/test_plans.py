"""Tests for physical query plans, which determine how jobs scale beyond test-sized data."""

import io
import re
from contextlib import redirect_stdout

import pytest

from reviewflow.plans import (
    balance,
    cascade,
    cleaning,
    comparison,
    evaluation,
    features,
    ingest,
    text,
    vocabulary,
)

# Plan small tables like large ones: many input splits and no automatic broadcast joins.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture
def plan_of(spark, small_dir):
    """Yield a helper that returns a job's formatted physical plan."""

    def explain(job, *args):
        with redirect_stdout(io.StringIO()) as stdout:
            job(spark, small_dir, *args).explain("formatted")
        return stdout.getvalue()

    for name, value in LARGE_TABLE_CONF.items():
        spark.conf.set(name, value)
    yield explain
    for name in LARGE_TABLE_CONF:
        spark.conf.unset(name)


def operators(plan):
    """Return the operator names in a plan, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def parametrize_jobs(*jobs):
    """Parametrize a test to run once per job."""
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@parametrize_jobs(
    ingest.parse_review_deliveries,
    cleaning.cast_label,
    text.normalize_text,
    text.remove_stop_words,
    text.filter_short_reviews,
    text.truncate_model_input,
    balance.split_train_test,
    features.hashed_term_frequencies,
    cascade.build_rating_prompts,
    cascade.second_stage_score,
)
def test_row_level_jobs_do_not_shuffle(plan_of, job):
    assert "Exchange" not in operators(plan_of(job))


@parametrize_jobs(
    cleaning.preprocess_reviews,
    cleaning.preprocessing_funnel,
    text.remove_stop_words,
    text.approx_length_quantiles,
    features.idf_weights,
    vocabulary.hash_collision_report,
    vocabulary.top_words_per_rating,
    vocabulary.approx_vocabulary_size,
)
def test_text_is_scanned_and_tokenized_once(plan_of, job):
    plan = plan_of(job)
    assert operators(plan).count("Scan") == plan.count("regexp_extract_all(") == 1


@parametrize_jobs(
    balance.class_balance_profile,
    balance.undersample_equal_classes,
    evaluation.classification_report,
    evaluation.product_prediction_report,
    comparison.compare_cascades,
    comparison.confidence_threshold_sweep,
    cascade.ensemble_vote,
)
def test_numeric_reports_prune_text_column(plan_of, job):
    schemas = re.findall(r"ReadSchema: .*", plan_of(job))
    assert schemas and not any("text:" in schema for schema in schemas)


@parametrize_jobs(
    evaluation.most_confident_errors,
    vocabulary.top_words_per_rating,
    vocabulary.top_words_per_product,
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, job):
    assert "WindowGroupLimit Exchange" in " ".join(operators(plan_of(job)))


@parametrize_jobs(
    features.tfidf_features, features.assemble_text_features, features.tfidf_terms
)
def test_idf_weights_use_broadcast_join(plan_of, job):
    assert {name for name in operators(plan_of(job)) if "Join" in name} == {
        "BroadcastHashJoin"
    }


def test_only_low_confidence_reviews_are_shuffled_for_inference(plan_of):
    operator_names = " ".join(
        operators(plan_of(cascade.relabel_with_prompt_model, lambda: list))
    )
    _, high_confidence, *low_confidence = operator_names.split("Scan")
    assert "Exchange" not in high_confidence and all(
        "Exchange" in branch for branch in low_confidence
    )
    assert "Python" not in operator_names


def test_model_name_filter_is_pushed_down_to_log_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*model_name,prompt", plan_of(cascade.cascade_prompt_replies)
    )
