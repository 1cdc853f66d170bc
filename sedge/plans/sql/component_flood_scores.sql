SELECT cokey, mukey,
    count(*) AS n_rows,
    count(*) FILTER (WHERE rating = 0 AND flodfreqcl IS DISTINCT FROM 'None') AS n_unrecognised,
    avg(rating) AS target,
    max(rating) AS worst
FROM (SELECT DISTINCT cokey, mukey FROM component) JOIN rated_months USING (cokey)
GROUP BY ALL
