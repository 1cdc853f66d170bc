SELECT subdataset, band_id, cell_id,
    count(*) AS n_pixels,
    avg(value) AS measure,
    min(value) AS min_value,
    max(value) AS max_value,
    median(value) AS median_value
FROM good_pixels
GROUP BY ALL
