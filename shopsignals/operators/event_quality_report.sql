-- One row: counts of rows, distinct rows, bad times, unknown types, null keys, and the
-- share of the heaviest session.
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
top AS (
  SELECT max(n) AS top_rows, count(*) AS n_sessions FROM (
    SELECT user_session, count(*) AS n FROM shop_events
    WHERE user_session IS NOT NULL GROUP BY user_session)
)
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shop_events)) AS BIGINT) AS n_distinct_rows,
       CAST(count(*) FILTER (WHERE t IS NULL) AS BIGINT) AS n_bad_time,
       CAST(count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN
            ('view', 'cart', 'remove_from_cart', 'purchase')) AS BIGINT) AS n_unknown_type,
       CAST(count(*) FILTER (WHERE user_session IS NULL) AS BIGINT) AS n_null_session,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS n_null_user,
       CAST((SELECT n_sessions FROM top) AS BIGINT) AS n_sessions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST((SELECT top_rows FROM top) AS DOUBLE) / count(*) AS top_session_share
FROM ev
