WITH snap AS (
  SELECT source_key, ref_no, scraped_at, raw_json
  FROM (SELECT *, row_number() OVER (PARTITION BY ref_no, scraped_at ORDER BY source_key) AS rn
        FROM listings_raw WHERE ref_no IS NOT NULL) AS b
  WHERE rn = 1
),
reviews_pos AS (
  SELECT ref_no, scraped_at, raw_json,
    unnest(range(CAST(COALESCE(json_array_length(raw_json, '$.reviews.reviews'), 0) AS BIGINT))) AS pos
  FROM snap
),
reviews AS (
  SELECT ref_no AS ref_no, scraped_at, CAST(pos AS INTEGER) AS pos,
    json_extract_string(raw_json, '$.reviews.reviews[' || pos || '].review_id') AS review_id,
    CAST(json_extract_string(raw_json, '$.reviews.reviews[' || pos || '].rating') AS INTEGER) AS rating,
    json_extract_string(raw_json, '$.reviews.reviews[' || pos || '].reviewer_name') AS reviewer_name,
    json_extract_string(raw_json, '$.reviews.reviews[' || pos || '].reviewer_country') AS reviewer_country,
    json_extract_string(raw_json, '$.reviews.reviews[' || pos || '].date') AS date,
    CAST(json_extract_string(raw_json, '$.reviews.reviews[' || pos || '].verified_buyer') AS BOOLEAN) AS verified_buyer,
    json_extract_string(raw_json, '$.reviews.reviews[' || pos || '].text') AS review_text
  FROM reviews_pos
)
SELECT reviewer_country, count(*) AS reviews, avg(CAST(rating AS DOUBLE)) AS mean_rating,
  avg(CASE WHEN verified_buyer THEN 1.0 ELSE 0.0 END) AS verified_share
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ref_no, review_id ORDER BY scraped_at, pos) AS rn
                     FROM reviews WHERE review_id IS NOT NULL) AS d WHERE rn = 1
      UNION ALL SELECT *, 1 FROM reviews WHERE review_id IS NULL) AS u
GROUP BY reviewer_country
