SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(scraped_at) > CAST(24 AS BIGINT) * 3600 * 1000000) AS late_rows,
  max((epoch_us(ingested_at) - epoch_us(scraped_at)) / 3.6e9) AS max_lag_hours,
  avg((epoch_us(ingested_at) - epoch_us(scraped_at)) / 3.6e9) AS mean_lag_hours
FROM listings_raw WHERE ingested_at IS NOT NULL
GROUP BY 1
