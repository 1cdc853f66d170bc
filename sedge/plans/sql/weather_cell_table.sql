SELECT cell_id,
    max(measure) FILTER (WHERE band_id = 1) AS weather_band_1,
    max(measure) FILTER (WHERE band_id = 2) AS weather_band_2,
    max(measure) FILTER (WHERE band_id = 3) AS weather_band_3,
    max(measure) FILTER (WHERE band_id = 4) AS weather_band_4,
    max(measure) FILTER (WHERE band_id = 5) AS weather_band_5,
    max(measure) FILTER (WHERE band_id = 6) AS weather_band_6,
    max(measure) FILTER (WHERE band_id = 7) AS weather_band_7,
    max(measure) FILTER (WHERE band_id = 8) AS weather_band_8,
    max(measure) FILTER (WHERE band_id = 9) AS weather_band_9
FROM cell_rain
WHERE band_id BETWEEN 1 AND 9
GROUP BY cell_id
