WITH texts AS (
    SELECT mukey,
        unnest(['compname', 'majcompflag', 'drainagecl', 'hydgrp', 'geomdesc']) AS attribute,
        unnest([compname, majcompflag, drainagecl, hydgrp, geomdesc]) AS value
    FROM component
), numbers AS (
    SELECT mukey,
        unnest(['comppct_r', 'slope_r', 'elev_r', 'airtempa_r']) AS attribute,
        unnest([comppct_r, slope_r, elev_r, airtempa_r]) AS value
    FROM component
)
SELECT mukey, attribute,
    sum(times)::BIGINT AS n_values,
    first(value ORDER BY times DESC, value) AS text_mode,
    NULL::DOUBLE AS number_mean
FROM (SELECT *, count(value) AS times FROM texts GROUP BY ALL)
GROUP BY mukey, attribute
UNION ALL
SELECT mukey, attribute, count(value), NULL, avg(value) FROM numbers GROUP BY mukey, attribute
