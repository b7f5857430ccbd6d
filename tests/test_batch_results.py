"""Compare every batch job that has an exact result with its DuckDB reference query."""

import pytest

from reviewflow.plans import (
    balance,
    balance_sql,
    cascade,
    cascade_sql,
    cleaning,
    cleaning_sql,
    comparison,
    comparison_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    replies,
    replies_sql,
    text,
    text_sql,
    training,
    training_sql,
    upkeep,
    upkeep_sql,
    vocabulary,
    vocabulary_sql,
)
from tests.support.tables import assert_same_rows, run_sql

EXPECTED_SQL = {
    ingest.parse_review_deliveries: ingest_sql.TYPED_CSV_RECORDS,
    ingest.infer_csv_schema: ingest_sql.CSV_COLUMN_TYPES,
    ingest.land_review_files: ingest_sql.FILE_RECONCILIATION,
    ingest.upsert_review_edits: ingest_sql.CURRENT_REVIEWS,
    cleaning.cast_label: cleaning_sql.CAST_SCORES,
    cleaning.null_profile: cleaning_sql.NULL_PROFILE,
    cleaning.prune_null_columns_and_rows: cleaning_sql.PRUNED_FEED,
    cleaning.dedup_reviews: cleaning_sql.DISTINCT_REVIEWS,
    cleaning.preprocess_reviews: cleaning_sql.PREPROCESSED_REVIEWS,
    cleaning.preprocess_any_table: cleaning_sql.PREPROCESSED_FEED,
    cleaning.preprocessing_funnel: cleaning_sql.CLEANING_FUNNEL,
    text.normalize_text: text_sql.NORMALIZED_TEXTS,
    text.tokenize_reviews: text_sql.REVIEW_TOKENS,
    text.remove_stop_words: text_sql.TOKENS_WITHOUT_STOP_WORDS,
    text.filter_short_reviews: text_sql.LONG_REVIEWS,
    text.combine_text_columns: text_sql.COMBINED_TEXTS,
    text.truncate_model_input: text_sql.TRUNCATED_TEXTS,
    balance.class_balance_profile: balance_sql.CLASS_BALANCE,
    balance.product_class_balance: balance_sql.PRODUCT_CLASS_BALANCE,
    features.hashed_term_frequencies: features_sql.BUCKET_COUNTS,
    features.idf_weights: features_sql.BUCKET_WEIGHTS,
    features.tfidf_features: features_sql.EXAMPLE_FEATURES,
    features.tfidf_new_reviews: features_sql.MESSAGE_FEATURES,
    features.assemble_text_features: features_sql.SUMMARY_AND_TEXT_FEATURES,
    features.tfidf_terms: features_sql.TERM_WEIGHTS,
    vocabulary.stem_vocabulary: vocabulary_sql.WORD_STEMS,
    vocabulary.hash_collision_report: vocabulary_sql.BUCKET_COLLISIONS,
    vocabulary.top_words_per_rating: vocabulary_sql.TOP_WORDS_PER_RATING,
    vocabulary.top_words_per_product: vocabulary_sql.TOP_WORDS_PER_PRODUCT,
    vocabulary.approx_frequent_words: vocabulary_sql.FREQUENT_WORDS,
    training.naive_bayes_baseline: training_sql.NAIVE_BAYES_RATINGS,
    cascade.route_by_confidence: cascade_sql.ROUTES,
    cascade.route_counts: cascade_sql.ROUTE_COUNTS,
    cascade.build_rating_prompts: cascade_sql.PROMPTS,
    cascade.second_stage_score: cascade_sql.SECOND_OPINIONS,
    cascade.resume_second_stage: cascade_sql.COMPLETED_SECOND_OPINIONS,
    cascade.cascade_star_labels: cascade_sql.STAR_LABEL_CASCADE,
    cascade.cascade_prompt_replies: cascade_sql.PROMPT_REPLY_CASCADE,
    cascade.ensemble_vote: cascade_sql.VOTES,
    replies.parse_star_labels: replies_sql.LABEL_RATINGS,
    replies.parse_generated_ratings: replies_sql.GENERATED_RATINGS,
    replies.second_stage_failures: replies_sql.CALL_OUTCOMES,
    evaluation.classification_report: evaluation_sql.FIRST_STAGE_QUALITY,
    evaluation.per_class_accuracy: evaluation_sql.ACCURACY_PER_RATING,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.rating_ranking_quality: evaluation_sql.RANKING_QUALITY,
    evaluation.confidence_calibration: evaluation_sql.CALIBRATION_BANDS,
    evaluation.most_confident_errors: evaluation_sql.CONFIDENT_ERRORS,
    evaluation.product_prediction_report: evaluation_sql.PRODUCT_PREDICTIONS,
    comparison.compare_cascades: comparison_sql.SYSTEM_QUALITY,
    comparison.compare_cascades_by_class: comparison_sql.SYSTEM_ACCURACY_PER_RATING,
    comparison.compare_cascades_by_length: comparison_sql.SYSTEM_ACCURACY_PER_LENGTH,
    comparison.compare_rating_distances: comparison_sql.SYSTEM_ORDINAL_METRICS,
    comparison.cascade_gain_and_loss: comparison_sql.FIXES_AND_REGRESSIONS,
    comparison.confidence_threshold_sweep: comparison_sql.THRESHOLD_SWEEP,
    upkeep.feed_vocabulary_drift: upkeep_sql.DAILY_DRIFT,
}


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, EXPECTED_SQL[job]))
