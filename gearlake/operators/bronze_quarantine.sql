SELECT source_key, ref_no, url, scraped_at, 'null_ref_no' AS reason
FROM listings_raw WHERE ref_no IS NULL
UNION ALL
SELECT source_key, ref_no, url, scraped_at, 'shadowed' AS reason
FROM (SELECT *, min(source_key) OVER (PARTITION BY ref_no, scraped_at) AS first_key
      FROM listings_raw WHERE ref_no IS NOT NULL) AS b
WHERE source_key <> first_key
