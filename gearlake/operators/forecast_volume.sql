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
d AS (SELECT make, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS d FROM parts),
b AS (SELECT min(d) AS d0, max(d) AS d1 FROM d),
days AS (SELECT CAST(unnest(generate_series(b.d0, b.d1, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
makes AS (SELECT DISTINCT make FROM d),
grid AS (SELECT m.make, days.d, (SELECT count(*) FROM d WHERE d.make IS NOT DISTINCT FROM m.make AND d.d = days.d) AS c
         FROM makes AS m, days),
fit AS (SELECT make, regr_intercept(c, CAST(d - (SELECT d0 FROM b) AS DOUBLE)) AS a,
               regr_slope(c, CAST(d - (SELECT d0 FROM b) AS DOUBLE)) AS s FROM grid GROUP BY make)
SELECT fit.make, CAST(b.d1 + CAST(h AS INTEGER) AS DATE) AS forecast_date,
  fit.a + fit.s * CAST((b.d1 - b.d0) + h AS DOUBLE) AS predicted_count
FROM fit, b, range(1, 8) AS t(h)
