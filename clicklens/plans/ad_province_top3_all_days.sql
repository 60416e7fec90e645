-- The three largest day-and-ad totals per province, days competing.
SELECT province, CAST(rnk AS INT) AS rank, date, ad_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY province ORDER BY click_count DESC, date, ad_id) AS rnk
  FROM {{ad_province_rollup}}) WHERE rnk <= 3
