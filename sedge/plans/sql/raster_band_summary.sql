WITH tiles AS (
    SELECT DISTINCT ON (tile_id) *,
        least(n_cols, n_rows, pixel_width, pixel_height) > 0 AND len(pixels) = n_cols::BIGINT * n_rows AS whole
    FROM raster_tiles
), bands AS (
    SELECT file_path, subdataset, band_id,
        count(*) AS n_tiles,
        sum(if(whole, len(pixels), 0))::BIGINT AS n_pixels,
        flatten(list([p::DOUBLE FOR p IN pixels IF whole AND isfinite(p) AND p IS DISTINCT FROM nodata])) AS good
    FROM tiles
    GROUP BY ALL
)
SELECT file_path, subdataset, band_id,
    (count(*) OVER (PARTITION BY file_path, subdataset))::INTEGER AS num_bands,
    n_tiles,
    n_pixels,
    len(good) AS n_good,
    list_min(good) AS min_value,
    list_max(good) AS max_value,
    list_avg(good) AS mean_value,
    list_stddev_pop(good) AS stddev_value
FROM bands
