SELECT o.order_id, o.customer_id, o.merchant_id, o.order_created_at, o.order_total_amount
FROM delivery_orders o
WHERE NOT EXISTS (SELECT 1 FROM consumers c WHERE c.customer_id = o.customer_id)
