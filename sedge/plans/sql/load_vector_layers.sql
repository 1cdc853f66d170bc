WITH names (table_name) AS (
    VALUES ('roads'), ('hydrography_area'), ('hydrography_line'), ('mupolygon'), ('component'), ('comonth')
), loaded (table_name, id, shape) AS (
    SELECT 'roads', road_id, geom_0 FROM roads
    UNION ALL SELECT 'hydrography_' || layer_name, water_id, geom_0 FROM hydrography
    UNION ALL SELECT 'mupolygon', objectid, shape FROM mupolygon
    UNION ALL SELECT 'component', cokey, NULL FROM component
    UNION ALL SELECT 'comonth', comonthkey, NULL FROM comonth
)
SELECT table_name,
    count(id) AS n_rows,
    count(DISTINCT id) AS n_ids,
    count(shape) AS n_shapes,
    coalesce(sum(octet_length(shape)), 0)::BIGINT AS shape_bytes
FROM names LEFT JOIN loaded USING (table_name)
GROUP BY table_name
