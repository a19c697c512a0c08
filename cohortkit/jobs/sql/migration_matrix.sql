-- uses: _base
, flags AS (
    SELECT customer_id, is_target,
           CAST(max(CASE WHEN order_created_month = 12 THEN 1 ELSE 0 END) AS INTEGER) AS in_start,
           CAST(max(CASE WHEN order_created_month = 1 THEN 1 ELSE 0 END) AS INTEGER) AS in_next
    FROM joined
    WHERE is_target IS NOT NULL
    GROUP BY customer_id, is_target
)
SELECT in_start, in_next, is_target, count(DISTINCT customer_id) AS customers
FROM flags
GROUP BY in_start, in_next, is_target
