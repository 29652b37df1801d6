"""Registry of queries by name, and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from feedmetrics.plans.archive.checking import read_reports, report_audit
from feedmetrics.plans.archive.combining import consolidate_reports, report_changes
from feedmetrics.plans.feeds.enlarging import load_test_job
from feedmetrics.plans.feeds.imitating import synthetic_feed_job
from feedmetrics.plans.feeds.importing import import_feed_files
from feedmetrics.plans.feeds.sizing import feed_profile, split_feed_files
from feedmetrics.plans.ingest.backlog import quarantine_backlog
from feedmetrics.plans.ingest.fixes import replay_line_fixes
from feedmetrics.plans.ingest.incremental import incremental_daily_metrics
from feedmetrics.plans.ingest.loading import (
    classify_lines,
    load_store_table,
    quarantine_rejects,
    read_one_region,
)
from feedmetrics.plans.ingest.repairs import suggested_line_fixes
from feedmetrics.plans.ingest.retiring import retire_old_lines
from feedmetrics.plans.models.forecast import visitor_forecast
from feedmetrics.plans.models.revenue import revenue_model
from feedmetrics.plans.models.segments import store_segments
from feedmetrics.plans.quality.deliveries import (
    delivery_completeness,
    file_quality_audit,
)
from feedmetrics.plans.quality.lines import reject_breakdown, unchecked_field_audit
from feedmetrics.plans.quality.regions import (
    region_spelling_suggestions,
    unknown_regions,
)
from feedmetrics.plans.quality.resends import redundant_files, resent_files
from feedmetrics.plans.report.job import job_counters, region_report_job, route_by_table
from feedmetrics.plans.report.metrics import (
    combined_region_metrics,
    configured_feed_metrics,
    deduplicated_region_metrics,
    normalized_region_metrics,
    region_metrics,
    salted_region_metrics,
)
from feedmetrics.plans.report.publishing import publish_checked_report
from feedmetrics.plans.routes.balancing import balanced_route_plan
from feedmetrics.plans.routes.delivery import balanced_route_shards, route_records
from feedmetrics.plans.routes.extending import extended_route_table
from feedmetrics.plans.routes.loads import (
    hash_route_collisions,
    region_skew_report,
    route_loads,
    sampled_route_loads,
)
from feedmetrics.plans.statistics.clipping import clipped_region_average
from feedmetrics.plans.statistics.sketches import (
    approx_distinct_stores,
    approx_hot_stores,
    approx_visitor_quantiles,
)
from feedmetrics.plans.statistics.spread import visitor_outliers, visitor_percentiles
from feedmetrics.plans.statistics.trend import region_daily_trend
from feedmetrics.plans.stores.comparisons import opening_cohorts, top_stores
from feedmetrics.plans.stores.history import store_region_history, store_reporting_gaps
from feedmetrics.plans.stores.register import register_mismatches, store_register_upsert
from feedmetrics.plans.stores.weekly_change import same_store_change
from feedmetrics.plans.subtotals.making import file_subtotals, store_subtotals
from feedmetrics.plans.subtotals.merging import merge_subtotals, subtotal_rollup
from feedmetrics.plans.subtotals.zero_counts import zero_count_warnings
from feedmetrics.streaming.monitoring import (
    stream_hourly_counters,
    stream_unknown_region_alerts,
)
from feedmetrics.streaming.records import stream_daily_metrics, stream_latest_per_store
from feedmetrics.streaming.report import (
    stream_delivery_audit,
    stream_region_report,
    stream_route_and_quarantine,
)

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        region_report_job,
        job_counters,
        publish_checked_report,
        route_by_table,
        region_metrics,
        salted_region_metrics,
        normalized_region_metrics,
        configured_feed_metrics,
        deduplicated_region_metrics,
        combined_region_metrics,
        load_test_job,
        synthetic_feed_job,
        feed_profile,
        split_feed_files,
        import_feed_files,
        replay_line_fixes,
        suggested_line_fixes,
        quarantine_backlog,
        incremental_daily_metrics,
        retire_old_lines,
        classify_lines,
        quarantine_rejects,
        load_store_table,
        read_one_region,
        file_quality_audit,
        resent_files,
        redundant_files,
        delivery_completeness,
        reject_breakdown,
        unchecked_field_audit,
        unknown_regions,
        region_spelling_suggestions,
        balanced_route_plan,
        extended_route_table,
        route_records,
        balanced_route_shards,
        route_loads,
        sampled_route_loads,
        hash_route_collisions,
        region_skew_report,
        file_subtotals,
        store_subtotals,
        merge_subtotals,
        subtotal_rollup,
        zero_count_warnings,
        read_reports,
        report_audit,
        consolidate_reports,
        report_changes,
        top_stores,
        opening_cohorts,
        store_region_history,
        store_reporting_gaps,
        register_mismatches,
        store_register_upsert,
        same_store_change,
        clipped_region_average,
        approx_distinct_stores,
        approx_visitor_quantiles,
        approx_hot_stores,
        visitor_percentiles,
        visitor_outliers,
        region_daily_trend,
        visitor_forecast,
        revenue_model,
        store_segments,
        stream_hourly_counters,
        stream_unknown_region_alerts,
        stream_daily_metrics,
        stream_latest_per_store,
        stream_region_report,
        stream_delivery_audit,
        stream_route_and_quarantine,
    )
}

_VALIDATED_INPUTS_PATH = Path(__file__).parent / "operators" / "validated_inputs.sql"


def load_expected_sql(query: Query) -> str | None:
    """Return DuckDB SQL that computes the query's expected result, or None if it has none.

    The SQL is the `.sql` file next to the query's module, prefixed by the shared validated inputs.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.exists():
        return None
    inputs, body = (
        path.read_text(encoding="utf-8") for path in (_VALIDATED_INPUTS_PATH, sql_path)
    )
    return f"{inputs}SELECT * FROM (\n{body})"
