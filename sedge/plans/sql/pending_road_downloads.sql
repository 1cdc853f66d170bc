SELECT href,
    if('road/shapefile/' || href IN (SELECT file_path FROM landed_files), 'landed', 'pending') AS status,
    count(DISTINCT listing_id) AS n_listings,
    first(url ORDER BY fetched_at DESC, listing_id DESC) || href AS fetch_url
FROM listed_links
GROUP BY href
