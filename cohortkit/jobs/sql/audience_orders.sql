-- uses: _base
SELECT customer_id, is_target, active, created_at, order_id, merchant_id, order_created_at,
       order_total_amount
FROM joined
