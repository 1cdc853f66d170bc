"""Registry of all jobs exposed by the CLI, in pipeline order."""

from sedge.models import cell_targets as cell_models
from sedge.models import components as component_models
from sedge.models import rain_patterns, uk_floods
from sedge.plans import (
    cell_statistics,
    components,
    feature_tables,
    global_cells,
    ingest,
    landing,
    roads,
    soil_shapes,
    soil_targets,
    uk_changes,
    uk_shapes,
    uk_squares,
    water,
    weather,
)
from sedge.streaming import bundles, squares, tiles

_INGESTION_JOBS = (
    landing.road_file_manifest,
    landing.pending_road_downloads,
    landing.landed_file_inventory,
    landing.shapefile_bundles,
    ingest.ingest_road_archives,
    ingest.ingest_water_shapefiles,
    ingest.ingest_soil_geodatabase,
    ingest.ingest_geojson_layers,
    ingest.ingest_any_vector_layer,
    ingest.load_vector_layers,
    ingest.raster_file_catalog,
)
_SOIL_JOBS = (
    soil_shapes.polygon_validity,
    soil_shapes.repair_invalid_polygons,
    soil_shapes.reproject_soil_polygons,
    soil_shapes.soil_hex_chips,
    soil_shapes.polygon_measures,
    soil_shapes.soil_polygon_overlaps,
    soil_shapes.top_flood_map_units,
    components.component_flood_scores,
    components.map_unit_typed_summary,
    components.stratified_component_holdout,
    components.sample_map_units,
    components.key_list_overlap,
    components.soil_join_loss_audit,
    soil_targets.soil_cell_targets,
    soil_targets.soil_targets_per_sample,
    soil_targets.soil_target_map,
    soil_targets.export_soil_map_layers,
    soil_targets.area_weighted_soil_targets,
    soil_targets.monthly_flood_profile,
)
_WEATHER_JOBS = (
    weather.weather_cell_table,
    weather.landed_weather_table,
    weather.raster_pixel_cells,
    weather.raster_band_summary,
    weather.raster_to_grid_measures,
    weather.land_cover_by_cell,
    weather.rain_extremes_by_cell,
    weather.approx_rain_quantiles,
    weather.zonal_rain_by_map_unit,
    weather.rain_at_soil_centroids,
    weather.fill_weather_gaps,
)
_ROAD_AND_WATER_JOBS = (
    roads.road_length_by_cell,
    roads.road_water_crossings,
    roads.flood_prone_road_lengths,
    roads.roads_cut_off_by_floods,
    water.water_features_by_cell,
    water.nearest_water_line,
    water.soil_near_water,
    water.steps_to_open_water,
    water.upstream_water_length,
)
_NATIONAL_GRID_JOBS = (
    uk_squares.tessellation_size_estimate,
    uk_squares.uk_cell_features,
    uk_squares.uk_cell_features_distinct,
    uk_squares.grade_columns_from_data,
    uk_squares.uk_cell_cover_shares,
    uk_squares.uk_grid_rollup,
    uk_squares.uk_metre_cell_counts,
    uk_squares.compact_warning_cells,
    uk_squares.alert_area_cell_lookup,
    uk_squares.contiguous_flood_zones,
    uk_shapes.warning_area_chips,
    uk_shapes.uk_layer_chips,
    uk_shapes.map_preview_geojson,
    uk_shapes.reproject_uk_features,
    uk_shapes.simplify_map_outlines,
    uk_shapes.dissolve_land_grades,
    uk_shapes.warning_history_overlaps,
    uk_shapes.unwarned_flood_area,
    uk_shapes.farmland_exposure_by_warning,
    uk_changes.merge_feature_changes,
    uk_changes.refresh_changed_cells,
    uk_changes.warning_cell_history,
)
_FEATURE_TABLE_JOBS = (
    feature_tables.train_test_feature_tables,
    feature_tables.build_features,
    feature_tables.build_in_two_runs,
    feature_tables.publish_targets_safely,
    feature_tables.migrate_component_table,
    global_cells.global_hex_cell_index,
    global_cells.global_cell_features,
    cell_statistics.neighbourhood_targets,
    cell_statistics.flood_hotspots,
    cell_statistics.feature_target_correlations,
    cell_statistics.split_leakage_cells,
    cell_statistics.approx_cells_per_drainage_class,
)
_MODEL_JOBS = (
    cell_models.cell_target_regression,
    cell_models.flood_model_search,
    cell_models.flood_feature_importance,
    component_models.component_flood_classifier,
    component_models.score_unlabelled_components,
    uk_floods.historic_flood_classifier,
    rain_patterns.rain_regime_clusters,
    rain_patterns.weather_band_components,
)
_STREAMING_JOBS = (
    bundles.stream_complete_bundles,
    squares.stream_uk_cell_counts,
    tiles.stream_weather_table,
    tiles.stream_rain_alerts,
    tiles.stream_tile_arrivals,
)

JOBS = {
    job.__name__: job
    for job in (
        *_INGESTION_JOBS,
        *_SOIL_JOBS,
        *_WEATHER_JOBS,
        *_ROAD_AND_WATER_JOBS,
        *_NATIONAL_GRID_JOBS,
        *_FEATURE_TABLE_JOBS,
        *_MODEL_JOBS,
        *_STREAMING_JOBS,
    )
}
