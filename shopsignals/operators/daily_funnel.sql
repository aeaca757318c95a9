-- Per calendar date of readable times: events per type, sessions per stage, purchase revenue.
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
SELECT CAST(t AS DATE) AS event_date,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts,
       CAST(count(*) FILTER (WHERE event_type = 'remove_from_cart') AS BIGINT) AS removes,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(count(DISTINCT user_session) FILTER (WHERE event_type = 'view') AS BIGINT) AS viewing_sessions,
       CAST(count(DISTINCT user_session) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carting_sessions,
       CAST(count(DISTINCT user_session) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS buying_sessions,
       coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS revenue
FROM ev WHERE t IS NOT NULL
GROUP BY CAST(t AS DATE)
