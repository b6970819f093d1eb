SELECT ref_no, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at,
  count(*) AS row_count
FROM listings_raw
WHERE ref_no IS NOT NULL AND ref_no <> ''
GROUP BY ref_no
