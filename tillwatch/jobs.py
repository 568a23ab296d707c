"""Registry of jobs by name. Each job takes a SparkSession and a source, and returns a DataFrame."""

from tillwatch.audits import codes, events
from tillwatch.audits import deliveries as delivery_audits
from tillwatch.audits import keys as key_audits
from tillwatch.audits import labels as label_audits
from tillwatch.features import (
    batches,
    deliveries,
    items,
    labels,
    swipes,
    tracking,
    wages,
)
from tillwatch.handovers import graph
from tillwatch.history import baselines, changes, shopper
from tillwatch.history import fraud as fraud_history
from tillwatch.models import (
    anomaly,
    backtest,
    fraud_class,
    history_risk,
    importance,
    rules,
)
from tillwatch.plans import (
    cleaning,
    history_table,
    publishing,
    refresh,
    snapshots,
    training,
)
from tillwatch.reports import estimates, measures
from tillwatch.reports import fraud as fraud_reports
from tillwatch.streaming import history as history_stream
from tillwatch.streaming import labels as label_stream
from tillwatch.streaming import payments as payment_streams
from tillwatch.streaming import regions as region_stream
from tillwatch.streaming import trips as trip_stream
from tillwatch.trips import sharing

JOBS = {
    job.__name__: job
    for job in (
        training.training_table,
        training.training_table_full,
        training.scoring_table,
        history_table.history_feature_table,
        history_table.sources_to_history_table,
        history_table.training_table_with_history,
        history_table.history_table_known_labels,
        publishing.publish_named_tables,
        cleaning.training_table_diff,
        refresh.training_table_merge,
        refresh.history_incremental_refresh,
        refresh.history_next_load,
        refresh.current_label_upsert,
        snapshots.shopper_feature_snapshot,
        snapshots.shopper_snapshot_backfill,
        labels.label_sample,
        labels.label_sample_repeatable,
        labels.labelled_deliveries,
        deliveries.delivery_time_features,
        deliveries.delivery_charge_features,
        deliveries.delivery_tip_refund_features,
        batches.batch_features,
        items.item_totals,
        wages.wage_ratios,
        tracking.anomaly_signals,
        swipes.swipe_features,
        shopper.history_features_per_key,
        shopper.new_delivery_history,
        fraud_history.known_fraud_history,
        fraud_history.lookback_distinct_deliveries,
        fraud_history.time_since_last_fraud,
        baselines.region_lookback_baseline,
        baselines.store_picking_lookback,
        baselines.shopper_wage_lookback,
        changes.shopper_change_points,
        sharing.overlapping_trips,
        sharing.shopper_shifts,
        sharing.account_concurrency,
        sharing.shopper_workload,
        sharing.swipe_trip_gaps,
        key_audits.source_key_audit,
        key_audits.orphan_key_audit,
        key_audits.join_fanout_audit,
        key_audits.enrichment_coverage,
        key_audits.shopper_mismatch_audit,
        delivery_audits.delivery_validation,
        label_audits.label_funnel,
        label_audits.label_conflicts,
        label_audits.label_leakage_report,
        codes.label_code_repairs,
        events.event_property_profile,
        fraud_reports.fraud_rate_by_segment,
        fraud_reports.fraud_cost_by_class,
        fraud_reports.label_delay_percentiles,
        fraud_reports.repeat_offenders,
        fraud_reports.swipe_basket_gap,
        measures.feature_profile_by_class,
        measures.shopper_behaviour_shift,
        measures.feature_drift,
        measures.feature_correlations,
        measures.feature_separation,
        estimates.approx_feature_quantiles,
        estimates.approx_active_shoppers,
        estimates.approx_heavy_shoppers,
        history_stream.stream_history_features,
        label_stream.stream_label_join,
        payment_streams.stream_wage_ratios,
        payment_streams.stream_swipe_features,
        payment_streams.stream_declined_swipe_windows,
        region_stream.stream_region_alerts,
        trip_stream.stream_stalled_trips,
        graph.shopper_handover_groups,
        graph.handover_risk_propagation,
        graph.handover_paths_to_fraud,
        graph.handover_brokers,
        fraud_class.fraud_class_model,
        fraud_class.score_unlabelled_deliveries,
        importance.fraud_feature_importance,
        backtest.fraud_model_backtest,
        rules.fraud_rule_search,
        history_risk.fraud_risk_from_history,
        anomaly.delivery_anomaly_scores,
    )
}
