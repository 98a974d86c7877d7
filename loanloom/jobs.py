"""Registry of command-line jobs, keyed by name."""

from loanloom.plans.audits import source_checks
from loanloom.plans.categories import encodings, mixes
from loanloom.plans.evaluation import folds, ranking
from loanloom.plans.ingest import cleaning, loading, merging
from loanloom.plans.matrices import build, examine
from loanloom.plans.rollups import compact, full
from loanloom.plans.training import baseline, boosting, compact_models, scoring, tuning
from loanloom.streaming import applications, histories

JOBS = {
    job.__name__: job
    for job in (
        loading.load_sources,
        loading.bureau_csv_ingest,
        loading.bureau_csv_load_report,
        loading.csv_type_inference,
        merging.bureau_delivery_upsert,
        merging.bureau_features_refresh,
        merging.credit_card_monthly_merge,
        cleaning.sentinel_to_null,
        source_checks.missing_profile,
        source_checks.approx_column_cardinality,
        source_checks.sentinel_audit,
        source_checks.source_key_audit,
        source_checks.history_coverage,
        compact.application_features_compact,
        compact.bureau_features_compact,
        compact.previous_application_features_compact,
        compact.pos_cash_features_compact,
        compact.installment_features_compact,
        compact.credit_card_features_compact,
        compact.bureau_credit_months,
        compact.installment_loan_rollup,
        full.application_features_full,
        full.bureau_features_full,
        full.previous_application_features_full,
        full.pos_cash_features_full,
        full.installment_features_full,
        full.credit_card_features_full,
        encodings.application_indicators,
        encodings.string_index,
        encodings.one_hot_vectors,
        encodings.encode_new_applications,
        mixes.bureau_category_shares,
        mixes.previous_application_category_shares,
        mixes.monthly_status_shares,
        build.feature_matrix_compact,
        build.feature_matrix_full,
        build.feature_matrix_staged_restart,
        build.feature_name_catalog,
        examine.infinite_column_screen,
        examine.matrix_split_profile,
        examine.single_feature_auc,
        examine.assemble_features,
        examine.sparse_learner_vectors,
        folds.kfold_assign,
        folds.stratified_kfold_assign,
        folds.fold_fill_values,
        folds.feature_quantile_bins,
        ranking.roc_auc,
        ranking.binned_roc_auc,
        ranking.roc_curve_points,
        ranking.fold_auc,
        ranking.segment_auc,
        baseline.linear_model_fit,
        compact_models.boosted_grid_search,
        compact_models.forest_grid_search,
        compact_models.grid_search_restart,
        compact_models.history_source_lift,
        compact_models.saved_model_scoring,
        boosting.kfold_boosting_slow_rate,
        boosting.kfold_boosting_fast_rate,
        boosting.kfold_boosting_column_sampled,
        boosting.kfold_boosting_tuned,
        boosting.score_applicants_all_presets,
        boosting.fold_importances,
        boosting.early_stopping_curve,
        boosting.fold_learning_curves,
        scoring.score_with_saved_model,
        scoring.score_with_saved_scorer,
        scoring.rescore_after_deliveries,
        tuning.tune_rate_and_sampling,
        tuning.tune_booster_family,
        tuning.tune_column_sampled_boosting,
        tuning.linear_search,
        tuning.tuned_model_submission,
        histories.stream_pos_cash_features,
        histories.stream_installment_features,
        histories.stream_bureau_month_rollup,
        histories.stream_card_status_shares,
        histories.stream_bureau_upsert,
        applications.stream_application_features,
        applications.stream_application_scoring,
    )
}
