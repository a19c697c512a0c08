SELECT customer_id, is_target, copies
FROM (SELECT customer_id, is_target, count(*) OVER (PARTITION BY customer_id) AS copies
      FROM assignments)
WHERE copies > 1
