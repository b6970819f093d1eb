SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, count(*) AS pages,
  count(*) FILTER (WHERE html IS NULL) AS failed,
  count(*) FILTER (WHERE html IS NOT NULL AND NOT regexp_matches(html, '(?is)<input\b[^>]*\bname\s*=\s*["'']?data\[parts_list\]\[1\]\[ref_no\]')) AS unmarked,
  count(DISTINCT url) AS distinct_urls,
  count(*) FILTER (WHERE html IS NULL) / CAST(count(*) AS DOUBLE) AS failed_share
FROM detail_pages GROUP BY 1
