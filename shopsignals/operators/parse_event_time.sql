-- Every event row with its time text parsed strictly (first ' UTC' removed; zero-padded
-- yyyy-MM-dd HH:mm:ss with a real date and time, year not 0000), null when unreadable.
WITH stripped AS (
  SELECT *,
         CASE WHEN strpos(event_time, ' UTC') > 0
              THEN substr(event_time, 1, strpos(event_time, ' UTC') - 1)
                   || substr(event_time, strpos(event_time, ' UTC') + 4)
              ELSE event_time END AS s
  FROM shop_events
)
SELECT CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]$')
                 AND substr(s, 1, 4) <> '0000'
            THEN try_strptime(s, '%Y-%m-%d %H:%M:%S') END AS event_time,
       event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM stripped
