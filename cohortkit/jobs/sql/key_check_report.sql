WITH
known AS (
    SELECT customer_id, merchant_id, order_id, order_created_at FROM delivery_orders
    WHERE customer_id IN (SELECT customer_id FROM consumers)
),
checks AS (
    SELECT 'consumers' AS table_name, ['customer_id', 'active', 'created_at'] AS key_columns,
           (SELECT count(*) FROM consumers WHERE customer_id IS NULL OR active IS NULL OR created_at IS NULL) AS null_rows,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM consumers
              WHERE customer_id IS NOT NULL AND active IS NOT NULL AND created_at IS NOT NULL
              GROUP BY customer_id, active, created_at HAVING count(*) > 1)) AS dup_rows
    UNION ALL
    SELECT 'assignments', ['customer_id', 'is_target'],
           (SELECT count(*) FROM assignments WHERE customer_id IS NULL OR is_target IS NULL),
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM assignments
              WHERE customer_id IS NOT NULL AND is_target IS NOT NULL
              GROUP BY customer_id, is_target HAVING count(*) > 1))
    UNION ALL
    SELECT 'assignments', ['customer_id'],
           (SELECT count(*) FROM assignments WHERE customer_id IS NULL),
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM assignments
              WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
    UNION ALL
    SELECT 'delivery_orders', ['customer_id', 'merchant_id', 'order_id', 'order_created_at'],
           (SELECT count(*) FROM known WHERE customer_id IS NULL OR merchant_id IS NULL
              OR order_id IS NULL OR order_created_at IS NULL),
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM known
              WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL AND order_id IS NOT NULL
                AND order_created_at IS NOT NULL
              GROUP BY customer_id, merchant_id, order_id, order_created_at HAVING count(*) > 1))
    UNION ALL
    SELECT 'delivery_orders', ['order_id'],
           (SELECT count(*) FROM delivery_orders WHERE order_id IS NULL),
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM delivery_orders
              WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
    UNION ALL
    SELECT 'order_feed', ['file_name', 'line_no'],
           (SELECT count(*) FROM order_feed WHERE file_name IS NULL OR line_no IS NULL),
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM order_feed
              WHERE file_name IS NOT NULL AND line_no IS NOT NULL
              GROUP BY file_name, line_no HAVING count(*) > 1))
)
SELECT table_name, key_columns,
       null_rows = 0 AND dup_rows = 0 AS ok,
       CASE WHEN null_rows > 0 THEN 'nulls' WHEN dup_rows > 0 THEN 'duplicates' ELSE 'ok' END AS status,
       CAST(CASE WHEN null_rows > 0 THEN null_rows ELSE dup_rows END AS BIGINT) AS offending_rows
FROM checks
