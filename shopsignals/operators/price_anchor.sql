-- Per session: mean price over the user's mean purchase price (0 without purchases,
-- +inf for a positive price over a zero purchase mean).
WITH stripped AS (
  SELECT *,
         CASE WHEN strpos(event_time, ' UTC') > 0
              THEN substr(event_time, 1, strpos(event_time, ' UTC') - 1)
                   || substr(event_time, strpos(event_time, ' UTC') + 4)
              ELSE event_time END AS s
  FROM shop_events
),
ev AS (
  SELECT *,
         CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]$')
                   AND substr(s, 1, 4) <> '0000'
              THEN try_strptime(s, '%Y-%m-%d %H:%M:%S') END AS t
  FROM stripped
),
sessions AS (
  SELECT user_session,
         first(user_id ORDER BY t ASC NULLS FIRST, user_id ASC NULLS FIRST) AS user_id,
         avg(price) AS session_avg_price
  FROM ev GROUP BY user_session
),
users AS (
  SELECT user_id, avg(price) FILTER (WHERE event_type = 'purchase') AS hist
  FROM ev WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT s.user_session, s.user_id, s.session_avg_price, u.hist AS hist_avg_purchase_price,
       CASE WHEN u.hist IS NULL OR s.session_avg_price IS NULL THEN 0.0
            WHEN u.hist = 0 AND s.session_avg_price = 0 THEN 0.0
            WHEN u.hist = 0 AND s.session_avg_price > 0 THEN CAST('inf' AS DOUBLE)
            WHEN u.hist = 0 THEN CAST('-inf' AS DOUBLE)
            ELSE s.session_avg_price / u.hist END AS relative_price_anchor
FROM sessions s LEFT JOIN users u ON s.user_id = u.user_id
