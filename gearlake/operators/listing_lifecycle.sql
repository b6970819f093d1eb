WITH snap AS (
  SELECT source_key, ref_no, scraped_at, raw_json
  FROM (SELECT *, row_number() OVER (PARTITION BY ref_no, scraped_at ORDER BY source_key) AS rn
        FROM listings_raw WHERE ref_no IS NOT NULL) AS b
  WHERE rn = 1
),
prices AS (
  SELECT ref_no, scraped_at, json_extract_string(raw_json, '$.price.currency') AS currency,
    CAST(json_extract_string(raw_json, '$.price.original_price') AS DECIMAL(12,2)) AS original_price,
    CAST(json_extract_string(raw_json, '$.price.current_price') AS DECIMAL(12,2)) AS current_price,
    CAST(json_extract_string(raw_json, '$.price.you_save_amount') AS DECIMAL(12,2)) AS you_save_amount,
    CAST(json_extract_string(raw_json, '$.price.you_save_percent') AS INTEGER) AS you_save_percent,
    CAST(json_extract_string(raw_json, '$.price.is_bargain_price') AS BOOLEAN) AS is_bargain
  FROM snap
)
SELECT p.ref_no, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS snapshots,
  COALESCE(max(c.price_changes), 0) AS price_changes, min(current_price) AS min_price, max(current_price) AS max_price
FROM prices AS p
LEFT JOIN (SELECT ref_no, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> current_price) AS price_changes
           FROM (SELECT ref_no, current_price, lag(current_price) OVER (PARTITION BY ref_no ORDER BY scraped_at) AS prev
                 FROM prices WHERE current_price IS NOT NULL) AS l GROUP BY ref_no) AS c ON c.ref_no = p.ref_no
GROUP BY p.ref_no
