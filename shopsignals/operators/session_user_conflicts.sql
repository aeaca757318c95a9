-- Sessions whose rows carry several user ids or a null one, with the chosen user.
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
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS n_null_user_rows,
       first(user_id ORDER BY t ASC NULLS FIRST, user_id ASC NULLS FIRST) AS chosen_user_id
FROM ev WHERE user_session IS NOT NULL
GROUP BY user_session
HAVING count(DISTINCT user_id) > 1 OR count(*) FILTER (WHERE user_id IS NULL) > 0
