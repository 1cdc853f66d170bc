-- Each row of monthly flooding with its rating.
SELECT *,
    CASE flodfreqcl
        WHEN 'Very frequent' THEN 5 WHEN 'Frequent' THEN 4 WHEN 'Occasional' THEN 3
        WHEN 'Rare' THEN 2 WHEN 'Very rare' THEN 1 ELSE 0
    END AS rating
FROM comonth
