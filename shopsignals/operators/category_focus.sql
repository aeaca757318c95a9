-- Per session with views: views, top-category views and their ratio.
WITH cv AS (
  SELECT user_session, category_code, count(*) AS n
  FROM shop_events WHERE event_type = 'view'
  GROUP BY user_session, category_code
)
SELECT user_session, CAST(sum(n) AS BIGINT) AS session_views,
       CAST(max(n) AS BIGINT) AS max_cat_view_count,
       max(n) / sum(n) AS category_focus_ratio
FROM cv GROUP BY user_session
