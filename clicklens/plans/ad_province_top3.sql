-- The three most clicked ads per province and day.
SELECT date, province, CAST(rnk AS INT) AS rank, ad_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) AS rnk
  FROM {{ad_province_rollup}}) WHERE rnk <= 3
