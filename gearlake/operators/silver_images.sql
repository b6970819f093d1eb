WITH snap AS (
  SELECT source_key, ref_no, scraped_at, raw_json
  FROM (SELECT *, row_number() OVER (PARTITION BY ref_no, scraped_at ORDER BY source_key) AS rn
        FROM listings_raw WHERE ref_no IS NOT NULL) AS b
  WHERE rn = 1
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
)
SELECT * FROM images
