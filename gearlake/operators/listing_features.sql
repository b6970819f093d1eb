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
shipping_pos AS (
  SELECT ref_no, scraped_at, raw_json,
    unnest(range(CAST(COALESCE(json_array_length(raw_json, '$.shipping.options'), 0) AS BIGINT))) AS pos
  FROM snap
),
shipping AS (
  SELECT ref_no AS ref_no, scraped_at, CAST(pos AS INTEGER) AS pos,
    json_extract_string(raw_json, '$.shipping.options[' || pos || '].destination_port') AS destination_port,
    json_extract_string(raw_json, '$.shipping.options[' || pos || '].freight_method') AS freight_method,
    CAST(json_extract_string(raw_json, '$.shipping.options[' || pos || '].price') AS DECIMAL(12,2)) AS price,
    json_extract_string(raw_json, '$.shipping.options[' || pos || '].currency') AS currency,
    json_extract_string(raw_json, '$.shipping.options[' || pos || '].etd') AS etd,
    json_extract_string(raw_json, '$.shipping.options[' || pos || '].eta') AS eta,
    json_extract_string(raw_json, '$.shipping.options[' || pos || '].estimated_delivery') AS estimated_delivery
  FROM shipping_pos
),
images_pos AS (
  SELECT ref_no, scraped_at, raw_json,
    unnest(range(CAST(COALESCE(json_array_length(raw_json, '$.images'), 0) AS BIGINT))) AS pos
  FROM snap
),
images AS (
  SELECT ref_no AS ref_no, scraped_at, CAST(pos AS INTEGER) AS pos,
    json_extract_string(raw_json, '$.images[' || pos || ']') AS image_url
  FROM images_pos
),
reviews_pos AS (
  SELECT ref_no, scraped_at, raw_json,
    unnest(range(CAST(COALESCE(json_array_length(raw_json, '$.reviews.reviews'), 0) AS BIGINT))) AS pos
  FROM snap
),
reviews AS (
  SELECT ref_no AS ref_no, scraped_at, CAST(pos AS INTEGER) AS pos,
    json_extract_string(raw_json, '$.reviews.reviews[' || pos || '].review_id') AS review_id,
    CAST(json_extract_string(raw_json, '$.reviews.reviews[' || pos || '].rating') AS INTEGER) AS rating,
    json_extract_string(raw_json, '$.reviews.reviews[' || pos || '].reviewer_name') AS reviewer_name,
    json_extract_string(raw_json, '$.reviews.reviews[' || pos || '].reviewer_country') AS reviewer_country,
    json_extract_string(raw_json, '$.reviews.reviews[' || pos || '].date') AS date,
    CAST(json_extract_string(raw_json, '$.reviews.reviews[' || pos || '].verified_buyer') AS BOOLEAN) AS verified_buyer,
    json_extract_string(raw_json, '$.reviews.reviews[' || pos || '].text') AS review_text
  FROM reviews_pos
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
)
SELECT p.ref_no, p.scraped_at,
  (epoch_us(p.scraped_at) - epoch_us(min(p.scraped_at) OVER (PARTITION BY p.ref_no))) / 86400e6 AS age_days,
  u.mileage_km, u.engine_cc,
  CASE WHEN r.original_price <> 0 THEN CAST(r.original_price - r.current_price AS DOUBLE) / CAST(r.original_price AS DOUBLE) END AS discount_ratio,
  CASE WHEN r.current_price <> 0 THEN CAST((SELECT min(price) FROM shipping AS s WHERE s.ref_no = p.ref_no AND s.scraped_at = p.scraped_at) AS DOUBLE)
       / CAST(r.current_price AS DOUBLE) END AS shipping_ratio,
  (SELECT count(*) FROM images AS i WHERE i.ref_no = p.ref_no AND i.scraped_at = p.scraped_at) AS image_count,
  (SELECT count(*) FROM reviews AS v WHERE v.ref_no = p.ref_no AND v.scraped_at = p.scraped_at) AS review_count,
  p.people_viewing
FROM parts AS p JOIN units AS u USING (ref_no, scraped_at) LEFT JOIN prices AS r USING (ref_no, scraped_at)
