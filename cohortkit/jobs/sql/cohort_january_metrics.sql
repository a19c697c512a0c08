-- uses: _base
SELECT customer_id, is_target, month_orders, month_amount, avg_ticket
FROM cm
WHERE order_created_month = 1 AND customer_id IN (SELECT customer_id FROM cohort)
