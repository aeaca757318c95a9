-- Per category code: sessions with a cart row there, those also with a purchase row there,
-- the difference and its share.
WITH s AS (
  SELECT category_code, user_session,
         max(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
  FROM shop_events
  WHERE user_session IS NOT NULL AND event_type IN ('cart', 'purchase')
  GROUP BY category_code, user_session
),
a AS (
  SELECT category_code, count(*) FILTER (WHERE c = 1) AS carting,
         count(*) FILTER (WHERE c = 1 AND p = 1) AS buying
  FROM s GROUP BY category_code
)
SELECT category_code, CAST(carting AS BIGINT) AS carting_sessions,
       CAST(buying AS BIGINT) AS buying_sessions,
       CAST(carting - buying AS BIGINT) AS abandoning_sessions,
       (carting - buying) / carting AS abandonment_rate
FROM a WHERE carting > 0
