WITH failing AS (
    SELECT 'consumers' AS table_name, customer_id, NULL AS is_target, active, created_at AT TIME ZONE 'UTC' AS created_at,
           NULL AS merchant_id, NULL AS order_id, NULL AS order_created_at,
           customer_id IS NULL OR active IS NULL OR created_at IS NULL AS has_null,
           count(*) OVER (PARTITION BY customer_id, active, created_at) AS n
    FROM consumers
    UNION ALL
    SELECT 'assignments', customer_id, is_target, NULL, NULL, NULL, NULL, NULL, customer_id IS NULL OR is_target IS NULL,
           count(*) OVER (PARTITION BY customer_id, is_target)
    FROM assignments
    UNION ALL
    SELECT 'delivery_orders', customer_id, NULL, NULL, NULL, merchant_id, order_id, order_created_at,
           customer_id IS NULL OR merchant_id IS NULL OR order_id IS NULL OR order_created_at IS NULL,
           count(*) OVER (PARTITION BY customer_id, merchant_id, order_id, order_created_at)
    FROM delivery_orders WHERE customer_id IN (SELECT customer_id FROM consumers)
)
SELECT table_name, CASE WHEN has_null THEN 'nulls' ELSE 'duplicates' END AS problem, customer_id, is_target, active,
       created_at, merchant_id, order_id, order_created_at
FROM failing WHERE has_null OR n > 1
