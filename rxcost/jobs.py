"""Every job by name, each a function ``(spark, raw_dir) -> DataFrame``."""

from __future__ import annotations

from rxcost.plans import (
    audit,
    claims,
    confidence,
    fills,
    formulary,
    gold,
    incremental,
    layout,
    links,
    members,
    models,
    periods,
    plan_choice,
    prior_auth,
    quality,
    quotes,
    refresh,
    requests,
    silver,
    substitution,
)
from rxcost.sources import bronze
from rxcost.streaming import jobs as streaming

JOBS = {
    "bronze_ingest": bronze.bronze_ingest,
    "bronze_ingest_available": bronze.bronze_ingest_available,
    "bronze_read_with_fallback": bronze.bronze_read_with_fallback,
    "quote_dedup": silver.quote_dedup,
    "silver_price_quote": silver.silver_price_quote,
    "silver_covered_alternative": silver.silver_covered_alternative,
    "silver_rtpb_request": silver.silver_rtpb_request,
    "silver_price_member": silver.silver_price_member,
    "silver_alternative_member": silver.silver_alternative_member,
    "silver_claim_member": silver.silver_claim_member,
    "silver_claims_with_members": silver.silver_claims_with_members,
    "silver_member_clean": silver.silver_member_clean,
    "silver_prescriber_clean": silver.silver_prescriber_clean,
    "silver_alternative_context": silver.silver_alternative_context,
    "silver_quote_member_via_request": requests.silver_quote_member_via_request,
    "gold_avg_oop_by_plan_type": gold.gold_avg_oop_by_plan_type,
    "gold_alt_savings_detail": gold.gold_alt_savings_detail,
    "gold_alt_savings_summary": gold.gold_alt_savings_summary,
    "gold_prior_auth_by_plan_type": gold.gold_prior_auth_by_plan_type,
    "gold_avg_oop_by_plan": gold.gold_avg_oop_by_plan,
    "gold_dod_vs_commercial_oop": gold.gold_dod_vs_commercial_oop,
    "gold_generic_switch_rate_by_plan": gold.gold_generic_switch_rate_by_plan,
    "gold_restriction_rates": gold.gold_restriction_rates,
    "gold_generic_opportunity_rate": gold.gold_generic_opportunity_rate,
    "medallion_refresh": refresh.medallion_refresh,
    "catalog_publish": refresh.catalog_publish,
    "table_preview": quotes.table_preview,
    "best_alternative_per_quote": quotes.best_alternative_per_quote,
    "top_savings_drugs": quotes.top_savings_drugs,
    "price_variation_by_drug": quotes.price_variation_by_drug,
    "price_outliers": quotes.price_outliers,
    "dod_vs_commercial_by_drug": quotes.dod_vs_commercial_by_drug,
    "oop_cube": quotes.oop_cube_report,
    "pharmacy_type_pivot": quotes.pharmacy_type_pivot_report,
    "monthly_oop_trend": quotes.monthly_oop_trend,
    "daily_oop_kpis": quotes.daily_oop_kpis,
    "quote_sample_stratified": quotes.quote_sample_stratified,
    "quote_quarantine": quotes.quote_quarantine,
    "quote_incremental_upsert": incremental.quote_incremental_upsert,
    "formulary_rule_as_of_quote": formulary.formulary_rule_as_of_quote,
    "formulary_coverage_gaps": formulary.formulary_coverage_gaps,
    "formulary_flag_consistency": formulary.formulary_flag_consistency,
    "formulary_version_overlaps": formulary.formulary_version_overlaps,
    "request_retry_collapse": requests.request_retry_collapse,
    "request_quote_reconciliation": requests.request_quote_reconciliation,
    "response_latency_by_channel": requests.response_latency_by_channel,
    "member_eligibility_check": requests.member_eligibility_check,
    "prescriber_sessions": requests.prescriber_sessions,
    "prescriber_generic_share": requests.prescriber_generic_share,
    "distinct_members_approx": requests.distinct_members_approx,
    "claim_latest_state": claims.claim_latest_state,
    "claim_oop_by_plan_month": claims.claim_oop_by_plan_month,
    "member_oop_accumulator": claims.member_oop_accumulator,
    "member_cost_ranking": claims.member_cost_ranking,
    "pharmacy_network_oop": claims.pharmacy_network_oop,
    "quote_to_fill_conversion": claims.quote_to_fill_conversion,
    "realized_generic_switch": claims.realized_generic_switch,
    "claim_reversal_lag": claims.claim_reversal_lag,
    "pa_turnaround_by_plan": prior_auth.pa_turnaround_by_plan,
    "pa_outcomes_by_drug_class": prior_auth.pa_outcomes_by_drug_class,
    "pa_decision_time_percentiles": prior_auth.pa_decision_time_percentiles,
    "audit_latency_percentiles": audit.audit_latency_percentiles,
    "audit_trail_completeness": audit.audit_trail_completeness,
    "referential_orphans": quality.referential_orphans,
    "dimension_key_duplicates": quality.dimension_key_duplicates,
    "schema_conformance_check": quality.schema_conformance_check,
    "column_profile": quality.column_profile,
    "phi_column_scrub": quality.phi_column_scrub,
    "substitution_groups": substitution.substitution_groups,
    "quote_stream_to_silver": streaming.quote_stream_to_silver,
    "quote_stream_kpis": streaming.quote_stream_kpis,
    "audit_stream_ingest": streaming.audit_stream_ingest,
    "audit_error_rate_windows": streaming.audit_error_rate_windows,
    "fill_price_vs_quote": fills.fill_price_vs_quote,
    "prescription_journey": fills.prescription_journey,
    "medication_adherence": fills.medication_adherence,
    "member_join_report": members.member_join_report,
    "deidentified_release": members.deidentified_release,
    "quote_price_change_alerts": quotes.quote_price_change_alerts,
    "period_kpis": periods.period_kpis,
    "plan_rate_confidence": confidence.plan_rate_confidence,
    "quote_lookup_layout": layout.quote_lookup_layout,
    "table_link_discovery": links.table_link_discovery,
    "cheapest_plan_per_member": plan_choice.cheapest_plan_per_member,
    "formulary_change_notices": formulary.formulary_change_notices,
    "k_anonymous_members": members.k_anonymous_members,
    "oop_price_model": models.oop_price_model,
    "pa_outcome_model": models.pa_outcome_model,
}
