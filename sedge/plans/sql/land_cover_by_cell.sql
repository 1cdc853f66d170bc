WITH classed AS (
    SELECT cell_id, value::INTEGER AS code, count(*) OVER (PARTITION BY cell_id, value) AS times
    FROM good_pixels
    WHERE subdataset = 'land_cover' AND band_id = 1 AND delivery = 1 AND value BETWEEN 1 AND 255 AND value % 1 = 0
)
SELECT cell_id,
    count(*) AS n_pixels,
    first(code ORDER BY times DESC, code) AS main_class,
    avg((code = 11)::INTEGER) AS water_share,
    avg((code BETWEEN 21 AND 24)::INTEGER) AS developed_share,
    avg((code BETWEEN 41 AND 43)::INTEGER) AS forest_share,
    avg((code IN (81, 82))::INTEGER) AS farmed_share,
    avg((code IN (90, 95))::INTEGER) AS wetland_share,
    avg((code NOT IN (11, 21, 22, 23, 24, 41, 42, 43, 81, 82, 90, 95))::INTEGER) AS other_share
FROM classed
GROUP BY cell_id
