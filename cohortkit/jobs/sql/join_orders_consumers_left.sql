SELECT o.order_id, o.customer_id, o.customer_name AS customer_name_x, o.order_total_amount,
       c.customer_name AS customer_name_y, c.active
FROM delivery_orders o
LEFT JOIN consumers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
