-- Each good pixel with its centre and hex cell. "delivery" numbers the copies of its tile from 1.
WITH tiles AS (
    SELECT *, row_number() OVER (PARTITION BY tile_id) AS delivery
    FROM raster_tiles
    WHERE least(n_cols, n_rows, pixel_width, pixel_height) > 0 AND len(pixels) = n_cols::BIGINT * n_rows
), unpacked AS (
    SELECT * EXCLUDE (pixels), unnest(pixels)::DOUBLE AS value, generate_subscripts(pixels, 1) - 1 AS place FROM tiles
), placed AS (
    SELECT *,
        (place // n_cols)::INTEGER AS pixel_row,
        (place % n_cols)::INTEGER AS pixel_col,
        west + (pixel_col + 0.5) * pixel_width AS east,
        if(east > 180, east - 360, east) AS lon,
        north - (pixel_row + 0.5) * pixel_height AS lat
    FROM unpacked
    WHERE isfinite(value) AND value IS DISTINCT FROM nodata
), projected AS (
    -- Albers on GRS80: the eccentricity, the cone constant, and the radius at the pixel's latitude.
    SELECT *,
        0.08181919104281579e0 AS e,
        0.6029027690657598e0 AS cone,
        sin(radians(lat)) AS sine,
        (1 - e * e) * (sine / (1 - e * e * sine * sine) + atanh(e * sine) / e) AS zone,
        6378137 * sqrt(1.34918203156097e0 - cone * zone) / cone AS radius
    FROM placed
), planar AS (
    SELECT *,
        radius * sin(cone * radians(lon + 96)) / 1409 AS x,
        (9928937.004248783e0 - radius * cos(cone * radians(lon + 96))) / 1409 AS y
    FROM projected
), near_rows AS (
    SELECT *, floor(y / 1.5)::BIGINT + unnest([0, 1]) AS r FROM planar
), near_cells AS (
    SELECT *, floor(x / sqrt(3) - r / 2)::BIGINT + unnest([0, 1]) AS q FROM near_rows
)
SELECT tile_id, delivery, subdataset, band_id, received_at, pixel_row, pixel_col, lon, lat, value,
    q || '_' || r AS cell_id
FROM near_cells
QUALIFY 1 = row_number() OVER (
    PARTITION BY tile_id, delivery, place ORDER BY (x - sqrt(3) * (q + r / 2)) ** 2 + (y - 1.5 * r) ** 2, r, q
)
