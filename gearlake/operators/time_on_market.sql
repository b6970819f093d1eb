WITH snap AS (
  SELECT source_key, ref_no, scraped_at, raw_json
  FROM (SELECT *, row_number() OVER (PARTITION BY ref_no, scraped_at ORDER BY source_key) AS rn
        FROM listings_raw WHERE ref_no IS NOT NULL) AS b
  WHERE rn = 1
),
parts AS (
  SELECT ref_no, scraped_at, nullif(json_extract_string(raw_json, '$.specifications."Product Name"'), '-') AS product_name,
    CAST(json_extract_string(raw_json, '$.price.current_price') AS DECIMAL(12,2)) AS current_price
  FROM snap
),
life AS (
  SELECT ref_no, arg_max(coalesce(product_name, chr(1)), scraped_at) AS kind,
    max(CAST(scraped_at AS DATE)) - min(CAST(scraped_at AS DATE)) AS days,
    max(CAST(scraped_at AS DATE)) + 30 <= (SELECT max(CAST(scraped_at AS DATE)) FROM parts) AS is_gone
  FROM parts GROUP BY ref_no
),
steps AS (
  SELECT d.kind, d.days, 1 - CAST(count(*) FILTER (l.days = d.days AND l.is_gone) AS DOUBLE) / count(*) AS factor
  FROM (SELECT DISTINCT kind, days FROM life WHERE is_gone) AS d JOIN life AS l ON l.kind = d.kind AND l.days >= d.days
  GROUP BY d.kind, d.days
),
curve AS (
  SELECT a.kind, a.days, product(b.factor) AS staying
  FROM steps AS a JOIN steps AS b ON a.kind = b.kind AND b.days <= a.days
  GROUP BY a.kind, a.days
)
SELECT nullif(kind, chr(1)) AS product_name, count(*) AS listings, count(*) FILTER (is_gone) AS gone,
  CAST((SELECT min(days) FROM curve AS c WHERE c.kind = life.kind AND staying <= 0.5 + 1e-9) AS INTEGER) AS median_days
FROM life GROUP BY kind
