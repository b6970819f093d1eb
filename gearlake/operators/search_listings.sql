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
base AS (
  SELECT p.*, r.currency, r.original_price, r.current_price, r.you_save_amount, r.you_save_percent, r.is_bargain
  FROM parts AS p LEFT JOIN prices AS r USING (ref_no, scraped_at)),
top AS (SELECT *, row_number() OVER (ORDER BY scraped_at DESC, ref_no, scraped_at) AS rank FROM base QUALIFY rank <= 20)
SELECT CAST(rank AS BIGINT) AS rank, ref_no, scraped_at, title, make, model, condition, product_name, model_code,
  reg_year_month, mileage, engine_model, engine_size, fuel, drive,
  (SELECT arg_min(i.image_url, i.pos) FROM images AS i WHERE i.ref_no = top.ref_no AND i.scraped_at = top.scraped_at) AS image,
  people_viewing,
  CASE WHEN current_price IS NOT NULL THEN {'currency': COALESCE(nullif(currency, ''), '$'),
    'original_price': CAST(original_price AS DOUBLE), 'current_price': CAST(current_price AS DOUBLE),
    'you_save_amount': CAST(you_save_amount AS DOUBLE), 'you_save_percent': you_save_percent,
    'is_bargain_price': COALESCE(is_bargain, false)} END AS price
FROM top
