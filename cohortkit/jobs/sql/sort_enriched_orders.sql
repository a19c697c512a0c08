WITH known AS (
    SELECT o.customer_id, o.order_id,
           try_cast(o.order_created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS order_created_at
    FROM delivery_orders o
    WHERE o.customer_id IN (SELECT customer_id FROM consumers)
)
SELECT customer_id, order_id, order_created_at,
       row_number() OVER (ORDER BY customer_id DESC, order_created_at ASC NULLS LAST,
                                   order_id ASC NULLS LAST) AS position
FROM known
