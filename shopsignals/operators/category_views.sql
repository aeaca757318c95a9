-- View rows per (session, category code); null values are groups of their own.
SELECT user_session, category_code, CAST(count(*) AS BIGINT) AS cat_view_count
FROM shop_events WHERE event_type = 'view'
GROUP BY user_session, category_code
