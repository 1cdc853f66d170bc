-- The mean rain of each hex cell and band.
SELECT cell_id, band_id, avg(value) AS measure FROM good_pixels WHERE subdataset = 'precip' GROUP BY ALL
