SELECT cokey, drainagecl, avg(rating) AS target
FROM (SELECT DISTINCT cokey, drainagecl FROM component) JOIN rated_months USING (cokey)
GROUP BY ALL
