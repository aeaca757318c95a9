-- Session feature table: one row per user_session (null is one group), eleven columns.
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
users AS (
  SELECT user_id,
         count(DISTINCT CAST(t AS DATE)) + max(CASE WHEN t IS NULL THEN 1 ELSE 0 END) AS visits,
         count(*) FILTER (WHERE event_type = 'cart') AS carts,
         count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removes,
         avg(price) FILTER (WHERE event_type = 'purchase') AS hist
  FROM ev GROUP BY user_id
),
sessions AS (
  SELECT user_session,
         first(user_id ORDER BY t ASC NULLS FIRST, user_id ASC NULLS FIRST) AS user_id,
         count(*) FILTER (WHERE event_type = 'view') AS depth,
         min(t) AS start,
         avg(price) AS avg_price
  FROM ev GROUP BY user_session
),
touches AS (
  SELECT user_session, product_id,
         min(t) FILTER (WHERE event_type = 'view') AS fv,
         min(t) FILTER (WHERE event_type IN ('cart', 'purchase')) AS fa
  FROM ev WHERE event_type IN ('view', 'cart', 'purchase')
  GROUP BY user_session, product_id
),
hes AS (
  SELECT user_session,
         avg(CAST(trunc((epoch_us(fa) - epoch_us(fv)) / 1000000.0) AS BIGINT)) AS hes
  FROM touches GROUP BY user_session
),
cat AS (
  SELECT user_session, category_code, count(*) AS n
  FROM ev WHERE event_type = 'view' GROUP BY user_session, category_code
),
focus AS (
  SELECT user_session, max(n) AS top FROM cat GROUP BY user_session
)
SELECT s.user_session,
       s.user_id,
       CAST(s.depth AS BIGINT) AS session_depth,
       coalesce(h.hes, 0.0) AS session_avg_hesitation_time,
       CAST(coalesce(u.visits, 1) AS BIGINT) AS return_visit_frequency,
       coalesce(u.hist, 0.0) AS hist_avg_purchase_price,
       CASE WHEN u.user_id IS NULL THEN 0.0
            WHEN u.carts = 0 AND u.removes = 0 THEN 0.0
            WHEN u.carts = 0 THEN CAST('inf' AS DOUBLE)
            ELSE u.removes / u.carts END AS cart_churn_rate,
       CASE WHEN s.depth = 0 OR f.top IS NULL THEN 0.0 ELSE f.top / s.depth END AS category_focus_ratio,
       CASE WHEN u.hist IS NULL OR s.avg_price IS NULL THEN 0.0
            WHEN u.hist = 0 AND s.avg_price = 0 THEN 0.0
            WHEN u.hist = 0 AND s.avg_price > 0 THEN CAST('inf' AS DOUBLE)
            WHEN u.hist = 0 THEN CAST('-inf' AS DOUBLE)
            ELSE s.avg_price / u.hist END AS relative_price_anchor,
       isodow(s.start) >= 6 AS is_weekend,
       CASE WHEN hour(s.start) < 7 THEN 'late-night'
            WHEN hour(s.start) < 18 THEN 'working-hours'
            ELSE 'evening' END AS time_of_day
FROM sessions s
LEFT JOIN hes h ON s.user_session = h.user_session
LEFT JOIN focus f ON s.user_session = f.user_session
LEFT JOIN users u ON s.user_id = u.user_id
