WITH snap AS (
  SELECT source_key, ref_no, scraped_at, raw_json
  FROM (SELECT *, row_number() OVER (PARTITION BY ref_no, scraped_at ORDER BY source_key) AS rn
        FROM listings_raw WHERE ref_no IS NOT NULL) AS b
  WHERE rn = 1
),
parts AS (
  SELECT ref_no, scraped_at, json_extract_string(raw_json, '$.url') AS url,
    json_extract_string(raw_json, '$.specifications."Product Name"') AS title,
    nullif(json_extract_string(raw_json, '$.specifications."Condition"'), '-') AS condition,
    nullif(json_extract_string(raw_json, '$.specifications."Make"'), '-') AS make,
    nullif(json_extract_string(raw_json, '$.specifications."Model"'), '-') AS model,
    nullif(json_extract_string(raw_json, '$.specifications."Product Name"'), '-') AS product_name,
    nullif(json_extract_string(raw_json, '$.specifications."Model Code"'), '-') AS model_code,
    nullif(json_extract_string(raw_json, '$.specifications."Reg. Year/month"'), '-') AS reg_year_month,
    nullif(json_extract_string(raw_json, '$.specifications."Mileage"'), '-') AS mileage,
    nullif(json_extract_string(raw_json, '$.specifications."Engine Model"'), '-') AS engine_model,
    nullif(json_extract_string(raw_json, '$.specifications."Engine Size"'), '-') AS engine_size,
    nullif(json_extract_string(raw_json, '$.specifications."Fuel"'), '-') AS fuel,
    nullif(json_extract_string(raw_json, '$.specifications."Drive"'), '-') AS drive,
    nullif(json_extract_string(raw_json, '$.specifications."Mission Type"'), '-') AS transmission,
    nullif(json_extract_string(raw_json, '$.specifications."Genuine Parts No."'), '-') AS genuine_parts_no,
    json_extract_string(raw_json, '$.description') AS description,
    CAST(json_extract_string(raw_json, '$.people_viewing_now') AS INTEGER) AS people_viewing
  FROM snap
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
r AS (
  SELECT p.ref_no, p.scraped_at, CAST(date_trunc('week', p.scraped_at AT TIME ZONE 'UTC') AS DATE) AS period_start,
    x.current_price, x.is_bargain FROM parts AS p LEFT JOIN prices AS x USING (ref_no, scraped_at)),
firsts AS (SELECT ref_no, min(scraped_at) AS first_at FROM r GROUP BY ref_no)
SELECT period_start, count(*) AS snapshots, count(DISTINCT ref_no) AS listings,
  (SELECT count(*) FROM firsts WHERE CAST(date_trunc('week', first_at AT TIME ZONE 'UTC') AS DATE) = r.period_start) AS new_listings,
  CAST(sum(current_price) AS DOUBLE) / count(current_price) AS mean_price,
  avg(CASE WHEN is_bargain THEN 1.0 ELSE 0.0 END) AS bargain_share
FROM r GROUP BY period_start
