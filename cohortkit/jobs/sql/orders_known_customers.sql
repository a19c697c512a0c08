SELECT order_id, customer_id, merchant_id, order_created_at, order_total_amount
FROM delivery_orders
WHERE customer_id IN (SELECT customer_id FROM consumers)
