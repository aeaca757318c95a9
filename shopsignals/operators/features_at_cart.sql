-- Features of each session with a cart from the rows up to its first cart, and whether a purchase followed.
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
carts AS (
  SELECT user_session, min(t) AS cart_time
  FROM ev WHERE event_type = 'cart' AND t IS NOT NULL AND user_session IS NOT NULL
  GROUP BY user_session
),
known AS (
  SELECT ev.* FROM ev JOIN carts c ON ev.user_session = c.user_session AND ev.t <= c.cart_time
),
sessions AS (
  SELECT user_session,
         first(user_id ORDER BY t ASC, user_id ASC NULLS FIRST) AS user_id,
         count(*) FILTER (WHERE event_type = 'view') AS depth,
         min(t) AS start,
         avg(price) AS avg_price
  FROM known GROUP BY user_session
),
users AS (
  SELECT c.user_session,
         count(DISTINCT CAST(e.t AS DATE)) AS visits,
         count(*) FILTER (WHERE e.event_type = 'cart') AS carts,
         count(*) FILTER (WHERE e.event_type = 'remove_from_cart') AS removes,
         avg(e.price) FILTER (WHERE e.event_type = 'purchase') AS hist
  FROM carts c
  JOIN sessions s ON s.user_session = c.user_session
  JOIN ev e ON e.user_id = s.user_id AND e.t <= c.cart_time
  GROUP BY c.user_session
),
touches AS (
  SELECT user_session, product_id,
         min(t) FILTER (WHERE event_type = 'view') AS fv,
         min(t) FILTER (WHERE event_type IN ('cart', 'purchase')) AS fa
  FROM known GROUP BY user_session, product_id
),
hes AS (
  SELECT user_session, avg(CAST(trunc((epoch_us(fa) - epoch_us(fv)) / 1000000.0) AS BIGINT)) AS hes
  FROM touches GROUP BY user_session
),
focus AS (
  SELECT user_session, max(n) AS top
  FROM (SELECT user_session, count(*) AS n FROM known WHERE event_type = 'view'
        GROUP BY user_session, category_code)
  GROUP BY user_session
),
later AS (
  SELECT DISTINCT c.user_session
  FROM carts c JOIN ev e ON e.user_session = c.user_session
  WHERE e.event_type = 'purchase' AND e.t > c.cart_time
)
SELECT s.user_session,
       s.user_id,
       CAST(s.depth AS BIGINT) AS session_depth,
       coalesce(h.hes, 0.0) AS session_avg_hesitation_time,
       CAST(coalesce(u.visits, 1) AS BIGINT) AS return_visit_frequency,
       coalesce(u.hist, 0.0) AS hist_avg_purchase_price,
       CASE WHEN coalesce(u.removes, 0) = 0 THEN 0.0
            WHEN u.carts = 0 THEN CAST('inf' AS DOUBLE)
            ELSE u.removes / u.carts END AS cart_churn_rate,
       CASE WHEN s.depth = 0 THEN 0.0 ELSE f.top / s.depth END AS category_focus_ratio,
       CASE WHEN u.hist IS NULL OR s.avg_price IS NULL OR s.avg_price = 0 AND u.hist = 0 THEN 0.0
            WHEN u.hist = 0 THEN sign(s.avg_price) * CAST('inf' AS DOUBLE)
            ELSE s.avg_price / u.hist END AS relative_price_anchor,
       isodow(s.start) >= 6 AS is_weekend,
       CASE WHEN hour(s.start) < 7 THEN 'late-night'
            WHEN hour(s.start) < 18 THEN 'working-hours'
            ELSE 'evening' END AS time_of_day,
       c.cart_time,
       CAST(l.user_session IS NOT NULL AS INTEGER) AS purchased
FROM sessions s
JOIN carts c ON s.user_session = c.user_session
LEFT JOIN hes h ON s.user_session = h.user_session
LEFT JOIN focus f ON s.user_session = f.user_session
LEFT JOIN users u ON s.user_session = u.user_session
LEFT JOIN later l ON s.user_session = l.user_session
