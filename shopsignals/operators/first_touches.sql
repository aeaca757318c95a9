-- Per (session, product) among view, cart and purchase rows: first view and first action times.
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
)
SELECT user_session, product_id,
       min(t) FILTER (WHERE event_type = 'view') AS first_view_time,
       min(t) FILTER (WHERE event_type IN ('cart', 'purchase')) AS first_action_time
FROM ev WHERE event_type IN ('view', 'cart', 'purchase')
GROUP BY user_session, product_id
