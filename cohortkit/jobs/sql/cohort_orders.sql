-- uses: _base
SELECT customer_id, is_target, merchant_id, order_created_at, order_total_amount,
       order_created_month
FROM joined
WHERE customer_id IN (SELECT customer_id FROM joined WHERE order_created_month = 12)
