-- uses: _base
, fences AS (
    SELECT order_created_month, is_target,
           quantile_cont(month_amount, 0.25) AS q1,
           quantile_cont(month_amount, 0.75) AS q3
    FROM cm GROUP BY order_created_month, is_target
)
SELECT c.customer_id, c.is_target, c.order_created_month, c.month_amount
FROM cm c
JOIN fences f ON f.order_created_month = c.order_created_month AND f.is_target = c.is_target
WHERE c.month_amount < f.q1 - 1.5 * (f.q3 - f.q1)
   OR c.month_amount > f.q3 + 1.5 * (f.q3 - f.q1)
