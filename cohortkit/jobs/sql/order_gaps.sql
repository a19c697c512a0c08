WITH known AS (
    SELECT o.customer_id, o.order_id,
           try_cast(o.order_created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS order_created_at
    FROM delivery_orders o
    WHERE o.customer_id IN (SELECT customer_id FROM consumers)
),
ordered AS (
    SELECT *,
           last_value(order_created_at IGNORE NULLS) OVER (
               PARTITION BY customer_id
               ORDER BY order_created_at ASC NULLS LAST, order_id ASC NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_order_time
    FROM known
)
SELECT customer_id, order_id, order_created_at, prev_order_time,
       CAST(floor((epoch_us(order_created_at) - epoch_us(prev_order_time)) / 86400000000.0) AS BIGINT)
           AS diff_days
FROM ordered
