-- The road archives that each directory page lists between its first table markers.
WITH pages AS (
    SELECT *, regexp_split_to_array(html, '\r\n|\r|\n') AS lines FROM listing_pages
), numbered AS (
    SELECT listing_id, url, fetched_at, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_num
    FROM pages
)
SELECT listing_id, url, fetched_at, row_num, split_part(split_part(line, 'href="', -1), '">', 1) AS href
FROM numbered
WINDOW page AS (PARTITION BY listing_id)
QUALIFY row_num > min(row_num) FILTER (WHERE regexp_full_match(line, ' *<table> *')) OVER page
    AND row_num < min(row_num) FILTER (WHERE regexp_full_match(line, ' *</table> *')) OVER page
    AND starts_with(href, 'tl_rd22_36')
