"""Registry of batch and streaming jobs, keyed by CLI name."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from jobtriage.plans import (
    audits,
    delivery,
    diagnostics,
    end_to_end,
    engagement,
    exchange,
    extraction,
    features,
    history,
    labelling,
    modelling,
    profiling,
    scoring,
    state,
)
from jobtriage.streaming import events, invoice_lines, revisions
from jobtriage.streaming.job import StreamJob

JOBS: Mapping[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        extraction.extract_cohort_state,
        extraction.extract_and_label_jobs,
        audits.source_row_counts,
        audits.revision_log_audit,
        audits.orphan_children,
        audits.column_profile,
        audits.approx_column_distincts,
        exchange.ingest_invoice_csv,
        exchange.invoice_csv_quarantine,
        exchange.export_jobs_csv,
        state.job_state,
        state.quote_states,
        state.invoice_states,
        state.activity_union,
        state.ghost_leads,
        labelling.rule_signals,
        labelling.open_quote_ages,
        labelling.job_money_at_risk,
        labelling.rule_labels,
        labelling.excluded_jobs,
        labelling.urgent_jobs,
        labelling.follow_up_jobs,
        labelling.cold_jobs,
        labelling.rule_hit_counts,
        labelling.ghost_lead_nudges,
        labelling.unanswered_quotes,
        history.job_status_history,
        history.daily_money_at_risk,
        history.weekly_label_backfill,
        history.refresh_job_labels,
        history.merge_quote_revisions,
        profiling.profile_job_book,
        profiling.entity_coverage,
        profiling.staleness_distribution,
        profiling.job_age_distribution,
        profiling.conversion_funnel,
        profiling.funnel_by_lead_source,
        profiling.status_lifecycle_crosstab,
        profiling.amount_distribution,
        profiling.approx_amount_quantiles,
        profiling.label_balance,
        profiling.label_feature_profile,
        profiling.approx_label_feature_medians,
        engagement.action_category_counts,
        engagement.account_activity_histogram,
        engagement.account_engagement,
        engagement.action_category_pivot,
        engagement.event_gaps,
        engagement.approx_active_accounts,
        engagement.engagement_vs_cold_share,
        features.build_feature_matrix,
        features.build_extended_feature_matrix,
        features.feature_list,
        features.recency_features,
        features.impute_recency_features,
        features.entity_count_features,
        features.financial_features,
        features.lifecycle_features,
        features.behaviour_features,
        features.lead_source_features,
        features.job_engagement_features,
        features.target_correlation,
        features.correlation_matrix,
        modelling.label_noise,
        modelling.stratified_split,
        modelling.balanced_class_weights,
        modelling.standard_scale,
        modelling.fit_category_model,
        modelling.holdout_report,
        modelling.model_metadata,
        modelling.top_coefficients,
        modelling.train_and_score_jobs,
        modelling.score_unlabelled_jobs,
        modelling.score_with_saved_model,
        scoring.score_jobs,
        scoring.confusion_matrix,
        scoring.classification_report,
        scoring.roc_curves,
        scoring.roc_auc,
        scoring.rule_vs_model_counts,
        scoring.rule_model_disagreements,
        diagnostics.explain_job_scores,
        diagnostics.feature_group_ablation,
        delivery.deliver_next_actions,
        delivery.assign_next_action,
        delivery.next_action_counts,
        delivery.risk_by_category,
        delivery.account_summary,
        delivery.urgent_worklist,
        delivery.backtest_money_recovery,
        end_to_end.triage_end_to_end,
        revisions.stream_job_state_upsert,
        revisions.stream_emergency_alerts,
        revisions.stream_job_labels,
        revisions.stream_money_at_risk,
        events.stream_account_engagement,
        events.stream_daily_action_counts,
        invoice_lines.stream_invoice_csv_ingest,
    )
}

STREAMS: Mapping[str, type[StreamJob]] = {
    "latest_jobs": revisions.LatestJobs,
    "emergency_alerts": revisions.EmergencyAlerts,
    "job_labels": revisions.JobLabels,
    "money_at_risk": revisions.MoneyAtRisk,
    "account_engagement": events.AccountEngagement,
    "daily_action_counts": events.DailyActionCounts,
    "invoice_ingest": invoice_lines.InvoiceIngest,
}
