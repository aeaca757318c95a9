-- Per session (null is one group): user of the first row by (time, user id) nulls first,
-- view count, earliest time and mean price over all rows.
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
SELECT user_session,
       first(user_id ORDER BY t ASC NULLS FIRST, user_id ASC NULLS FIRST) AS user_id,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS session_depth,
       min(t) AS session_start,
       avg(price) AS session_avg_price
FROM ev GROUP BY user_session
