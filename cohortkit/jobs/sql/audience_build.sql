SELECT coalesce(a.customer_id, c.customer_id) AS customer_id, a.is_target, c.active,
       c.created_at AT TIME ZONE 'UTC' AS created_at
FROM (SELECT customer_id, is_target FROM assignments WHERE customer_id IS NOT NULL) a
FULL OUTER JOIN consumers c ON a.customer_id = c.customer_id
