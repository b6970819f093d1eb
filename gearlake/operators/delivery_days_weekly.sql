WITH snap AS (
  SELECT source_key, ref_no, scraped_at, raw_json
  FROM (SELECT *, row_number() OVER (PARTITION BY ref_no, scraped_at ORDER BY source_key) AS rn
        FROM listings_raw WHERE ref_no IS NOT NULL) AS b
  WHERE rn = 1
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
m AS (
  SELECT CAST(date_trunc('week', scraped_at AT TIME ZONE 'UTC') AS DATE) AS week_start, destination_port,
    regexp_extract(trim(estimated_delivery), '^([0-9]+)(?:-([0-9]+))? (?i:days)$', 1) AS a,
    regexp_extract(trim(estimated_delivery), '^([0-9]+)(?:-([0-9]+))? (?i:days)$', 2) AS b
  FROM shipping WHERE regexp_matches(trim(estimated_delivery), '^([0-9]+)(?:-([0-9]+))? (?i:days)$'))
SELECT week_start, destination_port, count(*) AS options, avg(CAST(a AS DOUBLE)) AS mean_min_days,
  avg(CAST(CASE WHEN b <> '' THEN b ELSE a END AS DOUBLE)) AS mean_max_days
FROM m GROUP BY week_start, destination_port
