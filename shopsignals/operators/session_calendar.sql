-- Per session: start time, weekend flag and part of the day of the start.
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
starts AS (SELECT user_session, min(t) AS session_start FROM ev GROUP BY user_session)
SELECT user_session, session_start,
       isodow(session_start) >= 6 AS is_weekend,
       CASE WHEN hour(session_start) < 7 THEN 'late-night'
            WHEN hour(session_start) < 18 THEN 'working-hours'
            ELSE 'evening' END AS time_of_day
FROM starts
