"""Every job by name, for the command line and for tests."""

from crashsift.jobs import analytics, cases, catalog, delta_v, release, search, streaming

JOBS = {
    "latest_catalog": catalog.latest_catalog,
    "build_format_catalog": catalog.build_format_catalog,
    "format_catalog_all_years": catalog.format_catalog_all_years,
    "catalog_sizes": catalog.catalog_sizes,
    "label_dimensions": catalog.label_dimensions,
    "decode_labels": catalog.decode_labels,
    "makes_in_data": catalog.makes_in_data,
    "models_in_data": catalog.models_in_data,
    "make_options": catalog.make_options,
    "model_options": catalog.model_options,
    "resolve_labels": catalog.resolve_labels,
    "catalog_year_changes": catalog.catalog_year_changes,
    "lookup_preview": catalog.lookup_preview,
    "label_coverage_by_year": catalog.label_coverage_by_year,
    "mask_sentinels": delta_v.mask_sentinels,
    "edr_resultant": delta_v.edr_resultant,
    "kmh_to_mph": delta_v.kmh_to_mph,
    "cdc_plane_scope": delta_v.cdc_plane_scope,
    "cdc_delta_v": delta_v.cdc_delta_v,
    "cdc_delta_v_front": delta_v.cdc_delta_v_front,
    "edr_status": delta_v.edr_status,
    "edr_event_summary": delta_v.edr_event_summary,
    "edr_event_match": delta_v.edr_event_match,
    "edr_delta_v": delta_v.edr_delta_v,
    "edr_delta_v_front": delta_v.edr_delta_v_front,
    "attach_delta_v": delta_v.attach_delta_v,
    "filter_has_delta_v": delta_v.filter_has_delta_v,
    "filter_delta_v_range": delta_v.filter_delta_v_range,
    "project_result": delta_v.project_result_front,
    "delta_v_all_vehicles": delta_v.delta_v_all_vehicles,
    "delta_v_by_plane": delta_v.delta_v_by_plane,
    "clean_text": release.clean_text,
    "coerce_numeric": release.coerce_numeric,
    "filter_years": release.filter_years,
    "union_years": release.union_years,
    "table_profile": release.table_profile,
    "preview_rows": release.preview_rows,
    "vehicle_key_quality": release.vehicle_key_quality,
    "event_coverage_by_year": release.event_coverage_by_year,
    "filter_make_model": release.filter_make_model,
    "filter_model_year": release.filter_model_year,
    "damaged_vehicles": release.damaged_vehicles,
    "damage_plane_match": release.damage_plane_match,
    "vehicle_contact_match": release.vehicle_contact_match,
    "case_url": release.case_url,
    "ingest_release_tables": release.ingest_release_tables,
    "search_hot_make_any_plane": search.search_hot_make_any_plane,
    "search_hot_make_front": search.search_hot_make_front,
    "search_hot_make_front_contacts": search.search_hot_make_front_contacts,
    "search_hot_model_front_2024": search.search_hot_model_front_2024,
    "search_hot_model_front_2024_contacts": search.search_hot_model_front_2024_contacts,
    "search_by_vpic_codes": search.search_by_vpic_codes,
    "search_model_year_dv_range": search.search_model_year_dv_range,
    "search_lowercase_plane_contacts": search.search_lowercase_plane_contacts,
    "search_missing_event_year": search.search_missing_event_year,
    "form_search_by_labels": search.form_search_by_labels,
    "result_count": search.result_count,
    "order_results": search.order_results,
    "export_search_csv": search.export_search_csv,
    "search_counts_by_make_plane": search.search_counts_by_make_plane,
    "search_counts_by_model_plane": search.search_counts_by_model_plane,
    "edr_note_counts_by_year": analytics.edr_note_counts_by_year,
    "cdc_edr_difference_by_make": analytics.cdc_edr_difference_by_make,
    "delta_v_quantiles_by_make_plane": analytics.delta_v_quantiles_by_make_plane,
    "approx_distinct_cases_by_make": analytics.approx_distinct_cases_by_make,
    "edr_to_cdc_calibration": analytics.edr_to_cdc_calibration,
    "collision_groups": analytics.collision_groups,
    "collision_partners": cases.collision_partners,
    "complete_vpic_codes": cases.complete_vpic_codes,
    "case_dossiers": cases.case_dossiers,
    "comparable_crashes": cases.comparable_crashes,
    "damage_conflicts": cases.damage_conflicts,
    "delta_v_intervals": cases.delta_v_intervals,
    "publish_search_table": search.publish_search_table,
    "range_count_index": search.range_count_index,
    "release_coding_changes": catalog.release_coding_changes,
    "label_crosswalk": catalog.label_crosswalk,
    "incremental_year_ingest": streaming.incremental_year_ingest,
    "standing_search_refresh": streaming.standing_search_refresh,
}
