WITH stems AS (
    SELECT file_path[:-5] AS stem FROM landed_files WHERE ends_with(file_path, '.shp')
), members AS (
    SELECT stem, file_path[length(stem) + 2:] AS ending, size_bytes
    FROM stems JOIN landed_files ON starts_with(file_path, stem || '.')
    WHERE NOT contains(ending, '/')
)
SELECT stem,
    list(ending ORDER BY ending) AS extensions,
    sum(size_bytes)::BIGINT AS total_bytes,
    count_if(ending IN ('shp', 'shx', 'dbf')) = 3 AS complete
FROM members
GROUP BY stem
