"""Reusable DataFrame operators."""

from fathom.operators.checks import (
    check_accepted_values,
    check_expression,
    check_not_null,
    check_orphans,
    check_unique,
    daily_volume,
    freshness,
    repeated_keys,
    volume_outliers,
)
from fathom.operators.graph import min_reaching_label, shortest_paths_from, walk_pointers
from fathom.operators.history import (
    batch_times,
    collapse_islands,
    compact_loads,
    latest_per_key,
    newest_batch_rows,
    scd2_from_loads,
    upsert_latest,
)
from fathom.operators.ranking import distributed_rank
from fathom.operators.snapshots import (
    audit_columns,
    blend_at_cutover,
    build_dimension,
    change_timestamp,
    dedupe_with_multiplicity,
    events_to_intervals,
    evolve_schema,
    fiscal_calendar,
    golden_record,
    history_to_spine,
    mark_deleted,
    retain_rolling_window,
    snapshot_check,
    snapshot_timestamp,
    surrogate_key,
    value_dimension,
)
from fathom.operators.telemetry_ops import (
    compute_counters,
    event_parameters,
    merge_metric_sources,
    suggestion_outcomes,
)
from fathom.operators.windows import conditional_true_event, fill

__all__ = [
    "audit_columns", "batch_times", "blend_at_cutover",
    "build_dimension", "change_timestamp", "check_accepted_values", "check_expression", "check_not_null",
    "check_orphans", "check_unique", "collapse_islands", "compact_loads", "compute_counters",
    "conditional_true_event", "daily_volume", "dedupe_with_multiplicity", "distributed_rank",
    "event_parameters", "events_to_intervals", "evolve_schema", "fill", "fiscal_calendar", "freshness",
    "golden_record", "history_to_spine", "latest_per_key", "mark_deleted",
    "merge_metric_sources", "min_reaching_label", "newest_batch_rows", "repeated_keys", "retain_rolling_window",
    "scd2_from_loads", "shortest_paths_from", "snapshot_check", "snapshot_timestamp", "suggestion_outcomes", "surrogate_key",
    "upsert_latest", "value_dimension", "volume_outliers", "walk_pointers",
]
