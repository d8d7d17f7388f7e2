"""Registry of queries by name. Each query takes a session and a data directory and returns a DataFrame."""

from siteledger.plans.export import end_to_end
from siteledger.plans.export import refresh as map_refresh
from siteledger.plans.geocoding import estimates, gazetteer, quality, service
from siteledger.plans.history import occupancy, snapshots, versions
from siteledger.plans.learning import address_match, closures, sectors
from siteledger.plans.linkage import institutions, successions
from siteledger.plans.locations import building, refresh, trends
from siteledger.plans.locations import reports as location_reports
from siteledger.plans.matching import evaluation
from siteledger.plans.programs import cleaning as program_cleaning
from siteledger.plans.programs import reports as program_reports
from siteledger.plans.register import (
    audit,
    cleaning,
    loading,
    places,
    profile,
    updates,
    validation,
)
from siteledger.plans.spatial import access, areas
from siteledger.streaming import geocoder_calls, register_updates

QUERIES = {
    query.__name__: query
    for query in (
        cleaning.clean_register,
        cleaning.reread_clean_register,
        program_cleaning.clean_programs,
        program_cleaning.latest_programs,
        building.build_locations,
        building.locations_from_raw,
        building.location_recency_order,
        gazetteer.geocode_locations,
        gazetteer.geocode_outcomes,
        estimates.estimate_missing_coordinates,
        audit.audit_register,
        audit.institution_location_counts,
        end_to_end.register_to_gis,
        map_refresh.refresh_gis,
        service.geocode_with_retries,
        loading.check_csv_deliveries,
        validation.validate_register,
        updates.upsert_register,
        refresh.refresh_locations,
        refresh.rebuild_one_sector,
        evaluation.address_similarity,
        evaluation.match_coverage,
        evaluation.match_accuracy,
        evaluation.match_threshold_curve,
        evaluation.frequent_address_tokens,
        profile.code_frequencies,
        profile.unknown_codes,
        profile.sector_activity,
        profile.code_function_crosstab,
        profile.key_field_gaps,
        profile.date_parse_report,
        program_reports.program_sector_mapping,
        program_reports.program_type_crosstab,
        trends.openings_closures_by_decade,
        trends.facilities_by_year,
        trends.survival_curve,
        trends.programs_per_location,
        location_reports.duplicate_summary,
        location_reports.location_distributions,
        location_reports.address_quality,
        location_reports.mean_operating_years,
        location_reports.decade_distribution,
        location_reports.hidden_active_schools,
        location_reports.approx_distinct_addresses,
        snapshots.register_as_of,
        snapshots.register_changes,
        versions.address_history,
        versions.relocations,
        versions.version_gaps,
        occupancy.address_overlaps,
        occupancy.address_occupancy_spells,
        institutions.institution_branches,
        institutions.shared_addresses,
        institutions.institution_site_networks,
        places.fill_missing_places,
        quality.geocode_quality_flags,
        access.nearest_facility,
        access.closure_impact,
        areas.facility_density_grid,
        areas.campus_clusters,
        areas.planning_regions,
        register_updates.stream_clean_updates,
        register_updates.stream_latest_locations,
        register_updates.stream_geocode_updates,
        geocoder_calls.stream_geocoder_health,
        geocoder_calls.stream_quota_outages,
        address_match.learn_address_match,
        sectors.predict_sector_from_name,
        sectors.predict_program_sector,
        closures.predict_closure,
        successions.infer_successions,
    )
}
