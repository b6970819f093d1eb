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
)
SELECT ref_no, destination_port, scraped_at, min(price) AS min_price,
  arg_min_null(freight_method, price * 100000 + pos) AS freight_method, count(*) AS options
FROM (SELECT s.* FROM shipping AS s
      JOIN (SELECT ref_no, max(scraped_at) AS scraped_at FROM shipping GROUP BY ref_no) AS n
        ON n.ref_no = s.ref_no AND n.scraped_at = s.scraped_at) AS t
WHERE price IS NOT NULL AND destination_port IS NOT NULL
GROUP BY ref_no, destination_port, scraped_at
