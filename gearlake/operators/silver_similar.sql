WITH snap AS (
  SELECT source_key, ref_no, scraped_at, raw_json
  FROM (SELECT *, row_number() OVER (PARTITION BY ref_no, scraped_at ORDER BY source_key) AS rn
        FROM listings_raw WHERE ref_no IS NOT NULL) AS b
  WHERE rn = 1
),
similar_rows_pos AS (
  SELECT ref_no, scraped_at, raw_json,
    unnest(range(CAST(COALESCE(json_array_length(raw_json, '$.similar_items'), 0) AS BIGINT))) AS pos
  FROM snap
),
similar_rows AS (
  SELECT ref_no AS listing_ref_no, scraped_at, CAST(pos AS INTEGER) AS pos,
    json_extract_string(raw_json, '$.similar_items[' || pos || '].ref_no') AS similar_ref_no,
    json_extract_string(raw_json, '$.similar_items[' || pos || '].name') AS name,
    json_extract_string(raw_json, '$.similar_items[' || pos || '].url') AS url,
    json_extract_string(raw_json, '$.similar_items[' || pos || '].image') AS image,
    json_extract_string(raw_json, '$.similar_items[' || pos || '].condition') AS condition,
    CAST(json_extract_string(raw_json, '$.similar_items[' || pos || '].price') AS DECIMAL(12,2)) AS price,
    CAST(json_extract_string(raw_json, '$.similar_items[' || pos || '].original_price') AS DECIMAL(12,2)) AS original_price,
    json_extract_string(raw_json, '$.similar_items[' || pos || '].currency') AS currency,
    json_extract_string(raw_json, '$.similar_items[' || pos || '].discount_label') AS discount_label,
    json_extract_string(raw_json, '$.similar_items[' || pos || '].tag') AS tag
  FROM similar_rows_pos
)
SELECT * FROM similar_rows
