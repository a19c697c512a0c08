-- Shared definitions: registered customers whose only arm label is control or
-- target, the orders' UTC times, and every customer's totals, zeros included.
WITH
population AS (
    SELECT customer_id, min(is_target) AS is_target
    FROM assignments
    WHERE is_target IS NOT NULL AND customer_id IN (SELECT customer_id FROM consumers)
    GROUP BY customer_id
    HAVING count(DISTINCT is_target) = 1 AND min(is_target) IN ('control', 'target')
),
timed AS (
    SELECT *, try_cast(order_created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts
    FROM delivery_orders
),
totals AS (
    SELECT p.customer_id, p.is_target, count(o.order_id) AS orders, count(o.order_total_amount) AS priced,
           coalesce(sum(CAST(o.order_total_amount AS DECIMAL(38,6))), 0) AS spend
    FROM population p LEFT JOIN delivery_orders o ON o.customer_id = p.customer_id
    GROUP BY ALL
)
