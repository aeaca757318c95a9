-- Per session: mean whole seconds (truncated toward zero) from first view to first action.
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
touches AS (
  SELECT user_session, product_id,
         min(t) FILTER (WHERE event_type = 'view') AS fv,
         min(t) FILTER (WHERE event_type IN ('cart', 'purchase')) AS fa
  FROM ev WHERE event_type IN ('view', 'cart', 'purchase')
  GROUP BY user_session, product_id
),
h AS (
  SELECT user_session, CAST(trunc((epoch_us(fa) - epoch_us(fv)) / 1000000.0) AS BIGINT) AS secs
  FROM touches
)
SELECT user_session, avg(secs) AS session_avg_hesitation_time,
       CAST(count(secs) AS BIGINT) AS n_products
FROM h GROUP BY user_session
