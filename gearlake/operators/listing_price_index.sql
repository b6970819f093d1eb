WITH snap AS (
  SELECT source_key, ref_no, scraped_at, raw_json
  FROM (SELECT *, row_number() OVER (PARTITION BY ref_no, scraped_at ORDER BY source_key) AS rn
        FROM listings_raw WHERE ref_no IS NOT NULL) AS b
  WHERE rn = 1
),
parts AS (
  SELECT ref_no, scraped_at, nullif(json_extract_string(raw_json, '$.specifications."Product Name"'), '-') AS product_name,
    CAST(json_extract_string(raw_json, '$.price.current_price') AS DECIMAL(12,2)) AS current_price
  FROM snap
),
weeks AS (
  SELECT CAST(unnest(generate_series(min(date_trunc('week', scraped_at)), max(date_trunc('week', scraped_at)), INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM parts
),
listed AS (
  SELECT week_start, ref_no, arg_max({'kind': product_name, 'price': current_price}, scraped_at) AS newest
  FROM weeks JOIN parts ON scraped_at < week_start + INTERVAL 7 DAY
  GROUP BY week_start, ref_no
),
means AS (
  SELECT newest.kind AS product_name, week_start, count(*) AS listings,
    CAST(sum(newest.price) AS DOUBLE) / count(*) AS mean_price
  FROM listed WHERE newest.price IS NOT NULL GROUP BY newest.kind, week_start
)
SELECT product_name, week_start, listings, mean_price,
  100 * mean_price / nullif(first_value(mean_price) OVER (PARTITION BY product_name ORDER BY week_start), 0) AS price_index
FROM means
