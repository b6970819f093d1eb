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
prices AS (
  SELECT ref_no, scraped_at, json_extract_string(raw_json, '$.price.currency') AS currency,
    CAST(json_extract_string(raw_json, '$.price.original_price') AS DECIMAL(12,2)) AS original_price,
    CAST(json_extract_string(raw_json, '$.price.current_price') AS DECIMAL(12,2)) AS current_price,
    CAST(json_extract_string(raw_json, '$.price.you_save_amount') AS DECIMAL(12,2)) AS you_save_amount,
    CAST(json_extract_string(raw_json, '$.price.you_save_percent') AS INTEGER) AS you_save_percent,
    CAST(json_extract_string(raw_json, '$.price.is_bargain_price') AS BOOLEAN) AS is_bargain
  FROM snap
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
),
lp AS (
  SELECT p.*, r.currency, r.original_price, r.current_price, r.you_save_amount, r.you_save_percent, r.is_bargain
  FROM (SELECT *, row_number() OVER (PARTITION BY ref_no ORDER BY scraped_at DESC) AS rn FROM parts) AS p
  LEFT JOIN prices AS r ON r.ref_no = p.ref_no AND r.scraped_at = p.scraped_at WHERE p.rn = 1),
imgs AS (SELECT ref_no, list(image_url ORDER BY scraped_at, pos) AS images FROM images GROUP BY ref_no),
ship AS (SELECT ref_no, list({'destination_port': destination_port, 'freight_method': freight_method,
           'price': CAST(price AS DOUBLE), 'currency': COALESCE(currency, '$'), 'etd': etd, 'eta': eta,
           'estimated_delivery': estimated_delivery} ORDER BY price ASC NULLS LAST, scraped_at, pos) AS shipping_options
         FROM shipping GROUP BY ref_no),
sim AS (SELECT listing_ref_no AS ref_no, list({'ref_no': similar_ref_no, 'url': url, 'name': name, 'image': image,
           'condition': condition, 'price': CAST(price AS DOUBLE), 'original_price': CAST(original_price AS DOUBLE),
           'currency': COALESCE(currency, '$'), 'discount_label': discount_label, 'tag': tag}
           ORDER BY price ASC NULLS LAST, scraped_at, pos) AS similar_items FROM similar_rows GROUP BY listing_ref_no),
rev AS (SELECT ref_no, list({'review_id': review_id, 'rating': rating, 'reviewer_name': reviewer_name,
           'reviewer_country': reviewer_country, 'date': date, 'verified_buyer': COALESCE(verified_buyer, false),
           'text': review_text} ORDER BY date DESC NULLS LAST, scraped_at, pos) AS reviews FROM reviews GROUP BY ref_no)
SELECT lp.ref_no, lp.scraped_at, lp.url, lp.title, lp.make, lp.model, lp.condition, lp.product_name, lp.model_code,
  lp.reg_year_month, lp.mileage, lp.engine_model, lp.engine_size, lp.fuel, lp.drive, lp.transmission, lp.genuine_parts_no,
  lp.description, lp.people_viewing,
  CASE WHEN lp.current_price IS NOT NULL THEN {'currency': COALESCE(nullif(lp.currency, ''), '$'),
    'original_price': CAST(lp.original_price AS DOUBLE), 'current_price': CAST(lp.current_price AS DOUBLE),
    'you_save_amount': CAST(lp.you_save_amount AS DOUBLE), 'you_save_percent': lp.you_save_percent,
    'is_bargain_price': COALESCE(lp.is_bargain, false)} END AS price,
  imgs.images[1] AS cover_image, COALESCE(imgs.images, []) AS images,
  COALESCE(ship.shipping_options, []) AS shipping_options, COALESCE(sim.similar_items, []) AS similar_items,
  COALESCE(rev.reviews, []) AS reviews
FROM lp LEFT JOIN imgs USING (ref_no) LEFT JOIN ship USING (ref_no) LEFT JOIN sim USING (ref_no) LEFT JOIN rev USING (ref_no)
