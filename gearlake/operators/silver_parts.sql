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
)
SELECT ref_no, scraped_at, url, title, condition, make, model, product_name, model_code, reg_year_month, mileage, engine_model, engine_size, fuel, drive, transmission, genuine_parts_no, description, people_viewing FROM parts
