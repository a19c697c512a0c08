-- uses: _base
, wide AS (
    SELECT customer_id, is_target,
           CAST(coalesce(sum(CASE WHEN order_created_month = 12 THEN month_orders END), 0) AS BIGINT)
               AS start_orders,
           CAST(coalesce(sum(CASE WHEN order_created_month = 1 THEN month_orders END), 0) AS BIGINT)
               AS next_orders
    FROM cm
    WHERE order_created_month IN (12, 1) AND customer_id IN (SELECT customer_id FROM cohort)
    GROUP BY customer_id, is_target
)
SELECT is_target, next_orders, start_orders, count(*) AS customers
FROM wide
GROUP BY is_target, next_orders, start_orders
