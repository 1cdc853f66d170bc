WITH files AS (SELECT *, split_part(file_path, '/', -1) AS name FROM landed_files)
SELECT if(contains(file_path, '/'), split_part(file_path, '/', 1), '') AS source_folder,
    translate(
        if(contains(name, '.'), split_part(name, '.', -1), ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS extension,
    count(*) AS n_files,
    count(*) FILTER (WHERE size_bytes = 0) AS n_empty,
    sum(size_bytes)::BIGINT AS total_bytes,
    max(modified_at) AS newest_at
FROM files
GROUP BY ALL
