WITH days AS (
    SELECT *,
        if(count(*) OVER five_days = 5, sum(measure) OVER five_days, NULL) AS five_day_mm,
        band_id - row_number() OVER (PARTITION BY cell_id, wet ORDER BY band_id) AS spell
    FROM (SELECT *, round(measure, 6) >= 1 AS wet FROM cell_rain)
    WINDOW five_days AS (PARTITION BY cell_id ORDER BY band_id RANGE 4 PRECEDING)
)
SELECT cell_id,
    count(*)::INTEGER AS n_days,
    sum(measure) AS total_mm,
    max(measure) AS peak_mm,
    first(band_id ORDER BY round(measure, 6) DESC, band_id) AS peak_band,
    max(five_day_mm) AS max_5day_mm,
    max(if(wet, spell_days, 0))::INTEGER AS longest_wet_spell
FROM (SELECT *, count(*) OVER (PARTITION BY cell_id, wet, spell) AS spell_days FROM days)
GROUP BY cell_id
