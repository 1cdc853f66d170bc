SELECT tile_id, pixel_row, pixel_col, band_id, lon, lat, cell_id, value AS measure
FROM good_pixels
WHERE subdataset = 'precip' AND delivery = 1
