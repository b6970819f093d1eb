WITH snap AS (
  SELECT source_key, ref_no, scraped_at, raw_json
  FROM (SELECT *, row_number() OVER (PARTITION BY ref_no, scraped_at ORDER BY source_key) AS rn
        FROM listings_raw WHERE ref_no IS NOT NULL) AS b
  WHERE rn = 1
),
kv AS (
  SELECT unnest(json_keys(json_extract(raw_json, '$.specifications'))) AS spec_key, raw_json FROM snap)
SELECT spec_key, count(*) AS snapshots,
  count(*) FILTER (WHERE json_extract_string(raw_json, '$.specifications."' || spec_key || '"') IS NULL) AS null_values,
  count(DISTINCT json_extract_string(raw_json, '$.specifications."' || spec_key || '"')) AS distinct_values,
  spec_key IN ('Product Name', 'Condition', 'Make', 'Model', 'Model Code', 'Reg. Year/month', 'Mileage', 'Engine Model',
               'Engine Size', 'Fuel', 'Drive', 'Mission Type', 'Genuine Parts No.') AS mapped
FROM kv GROUP BY spec_key
