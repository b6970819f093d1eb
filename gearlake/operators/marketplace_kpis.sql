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
d AS (SELECT ref_no, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS d FROM parts),
life AS (SELECT ref_no, min(d) AS first_d, max(d) AS last_d FROM d GROUP BY ref_no),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM d),
daily AS (SELECT d.d, count(*) AS snapshots, count(DISTINCT d.ref_no) AS listings_seen FROM d GROUP BY d.d),
ages AS (SELECT s.d, avg(CAST(s.d - l.first_d AS DOUBLE)) AS mean_age_days
         FROM (SELECT DISTINCT ref_no, d FROM d) AS s JOIN life AS l USING (ref_no) GROUP BY s.d)
SELECT days.d AS kpi_date, COALESCE(daily.snapshots, 0) AS snapshots, COALESCE(daily.listings_seen, 0) AS listings_seen,
  (SELECT count(*) FROM life WHERE first_d = days.d) AS new_listings,
  (SELECT count(*) FROM life WHERE last_d + 30 = days.d) AS removed_listings, ages.mean_age_days
FROM days LEFT JOIN daily USING (d) LEFT JOIN ages USING (d)
