-- uses: _base
SELECT order_created_month, is_target, count(DISTINCT customer_id) AS customers
FROM joined
WHERE order_created_month IS NOT NULL AND is_target IS NOT NULL
GROUP BY order_created_month, is_target
