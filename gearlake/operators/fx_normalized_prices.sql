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
),
fx AS (SELECT DISTINCT ON (currency, rate_date) currency, rate_date, usd_per_unit FROM fx_rates),
p AS (SELECT *, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS d FROM prices)
SELECT p.ref_no, p.scraped_at, p.currency, p.current_price, fx.rate_date, fx.usd_per_unit,
  CAST(p.current_price AS DOUBLE) * fx.usd_per_unit AS current_price_usd
FROM p ASOF LEFT JOIN fx ON p.currency = fx.currency AND p.d >= fx.rate_date
