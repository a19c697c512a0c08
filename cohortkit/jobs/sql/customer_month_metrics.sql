-- uses: _base
SELECT customer_id, is_target, order_created_month, month_orders, lifetime_orders,
       month_amount, avg_ticket
FROM cmt
