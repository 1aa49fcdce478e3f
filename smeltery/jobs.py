"""Job registry. Each job takes `(spark, folder)` and returns a DataFrame."""

from smeltery.plans import publishing
from smeltery.plans.bronze import (
    damaged_xml,
    feed_loads,
    headers,
    maintenance,
    other_formats,
    packing,
    stage_audit,
    strict_load,
)
from smeltery.plans.gold import (
    all_formats,
    incremental,
    line_items,
    lineage,
    withdrawal,
)
from smeltery.plans.gold import refresh as gold_refresh
from smeltery.plans.identity import shared_emails, similar_customers
from smeltery.plans.models import amounts, categories
from smeltery.plans.quality import (
    attrition,
    corrections,
    duplicates,
    flags,
    integrity,
    profiles,
    reconciliation,
    refunds,
)
from smeltery.plans.reports import buying, estimates, over_time, rankings, sales
from smeltery.plans.silver import documents, export, history, upserts
from smeltery.plans.silver import refresh as silver_refresh
from smeltery.plans.steps import markup, reading, rows, storing, values
from smeltery.streaming import (
    channel_sales,
    current_state,
    ingestion,
    monitoring,
    payment_matching,
)

JOBS_BY_AREA = {
    "bronze": (
        feed_loads.bronze_transactions,
        feed_loads.bronze_customers_a,
        feed_loads.bronze_customers_c,
        feed_loads.bronze_orders_a,
        feed_loads.bronze_orders_c,
        feed_loads.bronze_products,
        feed_loads.bronze_payments,
        feed_loads.bronze_xml_rescue,
        feed_loads.bronze_load_all,
        packing.pack_stage,
        stage_audit.stage_manifest,
        stage_audit.quarantine_bad_files,
        headers.csv_header_check,
        maintenance.load_idempotent,
        maintenance.drop_header_rows,
        strict_load.load_continue_on_error,
        other_formats.load_csv_dialects,
        other_formats.load_json,
        damaged_xml.xml_fault_diagnosis,
        damaged_xml.xml_salvage_records,
        damaged_xml.xml_repair_unclosed_tags,
    ),
    "silver": (
        silver_refresh.silver_customers,
        silver_refresh.silver_orders,
        silver_refresh.silver_products,
        silver_refresh.silver_transactions,
        silver_refresh.silver_payments,
        silver_refresh.transactions_keep_missing_ids,
        documents.silver_xml_flatten,
        documents.keep_record_tags,
        documents.xml_line_items,
        documents.xml_path_census,
        documents.transactions_all_formats,
        export.sorted_output,
        upserts.silver_customers_upsert,
        upserts.silver_transactions_upsert,
        history.customer_history,
    ),
    "gold": (
        gold_refresh.gold_fact_sales,
        gold_refresh.gold_dim_customers,
        gold_refresh.gold_dim_products,
        gold_refresh.warehouse_full_refresh,
        gold_refresh.files_to_star_schema,
        gold_refresh.gold_fact_transactions,
        line_items.gold_fact_line_items,
        incremental.gold_fact_incremental,
        incremental.files_to_fact_incremental,
        all_formats.all_formats_to_star_schema,
        publishing.publish_warehouse_schemas,
        withdrawal.withdraw_loads,
        lineage.fact_lineage,
    ),
    "reports": (
        sales.sales_by_channel,
        sales.sales_by_order_status,
        sales.sales_by_segment,
        sales.sales_cube,
        sales.sales_by_category_month,
        rankings.top_products_by_category,
        rankings.customer_sales_summary,
        over_time.sales_by_segment_at_purchase,
        over_time.order_status_transitions,
        buying.customer_cohort_retention,
        buying.products_bought_together,
        estimates.approx_distinct_buyers,
        estimates.approx_amount_quantiles,
        estimates.approx_hot_keys,
    ),
    "quality": (
        duplicates.duplicate_counts,
        duplicates.singleton_groups,
        flags.rows_needing_correction,
        flags.amount_quality_report,
        profiles.unparseable_values,
        profiles.email_repair_report,
        profiles.column_profile,
        profiles.load_lag_report,
        attrition.silver_drop_reasons,
        attrition.revenue_bridge,
        integrity.orphan_keys,
        integrity.join_fanout_audit,
        reconciliation.payment_reconciliation,
        reconciliation.catalog_price_check,
        refunds.negative_amount_review,
        corrections.sale_corrections,
        corrections.placeholder_suggestions,
    ),
    "identity": (
        shared_emails.customer_id_conflicts,
        shared_emails.customer_identity_groups,
        similar_customers.match_similar_customers,
    ),
    "models": (
        categories.predict_product_category,
        amounts.estimate_missing_amounts,
    ),
    "streaming": (
        ingestion.stream_ingest,
        ingestion.stream_xml_flatten,
        current_state.stream_transactions_dedup,
        current_state.stream_order_status,
        channel_sales.stream_sales_by_channel,
        monitoring.stream_quality_by_day,
        payment_matching.stream_payment_match,
    ),
    "steps": (
        reading.load_named_files,
        reading.load_csv,
        reading.load_xml,
        reading.load_whole_text,
        reading.load_lineage,
        storing.append_table,
        storing.replace_table,
        storing.reset_and_reload,
        storing.scan_table,
        rows.conform_columns,
        rows.require_keys,
        rows.keep_active,
        rows.drop_control_rows,
        rows.join_customers,
        rows.join_orders,
        rows.join_products,
        rows.join_payments,
        rows.dedup_customers,
        rows.dedup_transactions,
        rows.dedup_fact_grain,
        rows.union_customers,
        rows.union_orders,
        markup.flatten_children,
        markup.xml_try_parse,
        markup.xml_strip_envelope,
        markup.xml_extract_paths,
        markup.xml_extract_attribute,
        markup.xml_layout_fallback,
        markup.xml_tag_aliases,
        values.build_full_name,
        values.fill_blanks,
        values.validate_email,
        values.repair_email,
        values.parse_float,
        values.parse_integer,
        values.force_positive,
        values.default_missing_date,
        values.parse_date_or_default,
        values.fill_missing_ids,
        values.flag_amount_quality,
    ),
}
JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
