-- Stored top 3 (messages before the cutoff) with every touched (date, province) replaced by the fresh top 3.
WITH k AS {{ad_keyed_clicks}},
cut AS (SELECT make_timestamp((epoch_us(min(received_at)) + epoch_us(max(received_at))) // 2 // 1000000 * 1000000) AS at
        FROM ad_click_log),
kb AS (SELECT k.* FROM k, cut WHERE k.received_at < cut.at),
ban_b AS (SELECT user_id FROM kb GROUP BY date, user_id, ad_id HAVING count(*) > ${threshold}),
ban_a AS (SELECT user_id FROM k GROUP BY date, user_id, ad_id HAVING count(*) > ${threshold}),
roll_b AS (SELECT date, province, ad_id, count(*) AS click_count FROM kb
           WHERE user_id NOT IN (SELECT user_id FROM ban_b) GROUP BY ALL),
roll_a AS (SELECT date, province, ad_id, count(*) AS click_count FROM k
           WHERE user_id NOT IN (SELECT user_id FROM ban_a) GROUP BY ALL),
top_b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) AS rnk
                         FROM roll_b) WHERE rnk <= 3),
top_a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) AS rnk
                         FROM roll_a) WHERE rnk <= 3),
touched AS (SELECT DISTINCT date, province FROM k, cut WHERE k.received_at >= cut.at)
SELECT date, province, CAST(rnk AS INT) AS rank, ad_id, click_count FROM top_b
WHERE (date, province) NOT IN (SELECT (date, province) FROM touched)
UNION ALL
SELECT date, province, CAST(rnk AS INT) AS rank, ad_id, click_count FROM top_a
WHERE (date, province) IN (SELECT (date, province) FROM touched)
