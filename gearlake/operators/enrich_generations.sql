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
units AS (
  SELECT ref_no, scraped_at,
    CAST(round(CAST(nullif(replace(regexp_extract(mileage, '([0-9,]*[0-9][0-9,]*(?:\.[0-9,]*)?|[0-9,]*\.[0-9,]*[0-9][0-9,]*)', 1), ',', ''), '') AS DECIMAL(30,6))
               * CASE WHEN lower(mileage) LIKE '%mi%' THEN 1.609344 ELSE 1 END, 0) AS BIGINT) AS mileage_km,
    CAST(round(CAST(nullif(replace(regexp_extract(engine_size, '([0-9,]*[0-9][0-9,]*(?:\.[0-9,]*)?|[0-9,]*\.[0-9,]*[0-9][0-9,]*)', 1), ',', ''), '') AS DECIMAL(30,6))
               * CASE WHEN regexp_extract(engine_size, '([0-9,]*[0-9][0-9,]*(?:\.[0-9,]*)?|[0-9,]*\.[0-9,]*[0-9][0-9,]*)\s*[lL]', 1) <> ''
                       AND regexp_extract(engine_size, '([0-9,]*[0-9][0-9,]*(?:\.[0-9,]*)?|[0-9,]*\.[0-9,]*[0-9][0-9,]*)\s*[lL]', 1) = regexp_extract(engine_size, '([0-9,]*[0-9][0-9,]*(?:\.[0-9,]*)?|[0-9,]*\.[0-9,]*[0-9][0-9,]*)', 1)
                      THEN 1000 ELSE 1 END, 0) AS INTEGER) AS engine_cc,
    CAST(nullif(regexp_extract(trim(reg_year_month), '^([0-9]{4})/[0-9]{1,2}$', 1), '') AS INTEGER) AS reg_year,
    CASE WHEN CAST(nullif(regexp_extract(trim(reg_year_month), '^[0-9]{4}/([0-9]{1,2})$', 1), '') AS INTEGER) BETWEEN 1 AND 12
         THEN CAST(nullif(regexp_extract(trim(reg_year_month), '^[0-9]{4}/([0-9]{1,2})$', 1), '') AS INTEGER) END AS reg_month
  FROM parts
),
m AS (
  SELECT u.ref_no, u.scraped_at, u.reg_year,
    arg_max(g.generation_id, CAST(g.year_from AS BIGINT) * 1000000000 - g.generation_id) AS generation_id,
    arg_max(g.generation, CAST(g.year_from AS BIGINT) * 1000000000 - g.generation_id) AS generation
  FROM parts AS p JOIN units AS u USING (ref_no, scraped_at)
  JOIN vehicle_generations AS g ON lower(trim(g.make)) = lower(trim(p.make)) AND lower(trim(g.model)) = lower(trim(p.model))
   AND g.year_from <= u.reg_year AND (g.year_to IS NULL OR u.reg_year <= g.year_to)
  GROUP BY ALL)
SELECT p.ref_no, p.scraped_at, u.reg_year, m.generation_id, m.generation,
  r.original_price - r.current_price AS discount_amount,
  CASE WHEN r.original_price <> 0 THEN CAST(r.original_price - r.current_price AS DOUBLE) / CAST(r.original_price AS DOUBLE) END AS discount_ratio
FROM parts AS p JOIN units AS u USING (ref_no, scraped_at)
LEFT JOIN prices AS r USING (ref_no, scraped_at)
LEFT JOIN m USING (ref_no, scraped_at)
