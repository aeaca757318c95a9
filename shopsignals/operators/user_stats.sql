-- Per user (null is one group): active days (a null time counts once more), carts, removes,
-- mean purchase price and cart churn rate.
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
SELECT user_id,
       CAST(count(DISTINCT CAST(t AS DATE)) + max(CASE WHEN t IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS return_visit_frequency,
       CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS total_carts,
       CAST(count(*) FILTER (WHERE event_type = 'remove_from_cart') AS BIGINT) AS total_removes,
       avg(price) FILTER (WHERE event_type = 'purchase') AS hist_avg_purchase_price,
       CASE WHEN count(*) FILTER (WHERE event_type = 'cart') = 0
                 AND count(*) FILTER (WHERE event_type = 'remove_from_cart') = 0 THEN 0.0
            WHEN count(*) FILTER (WHERE event_type = 'cart') = 0 THEN CAST('inf' AS DOUBLE)
            ELSE count(*) FILTER (WHERE event_type = 'remove_from_cart')
                 / count(*) FILTER (WHERE event_type = 'cart') END AS cart_churn_rate
FROM ev GROUP BY user_id
