-- uses: _base
SELECT customer_id, is_target, order_created_month, avg_ticket,
       row_number() OVER (ORDER BY avg_ticket ASC NULLS LAST, customer_id, is_target,
                                   order_created_month) AS position
FROM cm
WHERE customer_id IN (SELECT customer_id FROM joined WHERE order_created_month = 12)
