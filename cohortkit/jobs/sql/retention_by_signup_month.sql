-- uses: _base
, signups AS (
    SELECT DISTINCT customer_id, is_target,
           CAST(date_trunc('month', created_at) AS DATE) AS signup_month
    FROM consumer_arms
    WHERE is_target IS NOT NULL
),
flags AS (
    SELECT customer_id, is_target,
           max(CASE WHEN order_created_month = 12 THEN 1 ELSE 0 END) AS in_start,
           max(CASE WHEN order_created_month = 1 THEN 1 ELSE 0 END) AS in_next
    FROM joined
    WHERE is_target IS NOT NULL
    GROUP BY customer_id, is_target
),
counts AS (
    SELECT s.signup_month, s.is_target,
           count(DISTINCT s.customer_id) AS consumers,
           count(DISTINCT CASE WHEN f.in_start = 1 THEN s.customer_id END) AS start_customers,
           count(DISTINCT CASE WHEN f.in_start = 1 AND f.in_next = 1 THEN s.customer_id END) AS retained
    FROM signups s
    LEFT JOIN flags f ON f.customer_id = s.customer_id AND f.is_target = s.is_target
    GROUP BY s.signup_month, s.is_target
)
SELECT signup_month, is_target, consumers, start_customers, retained,
       CAST(retained AS DOUBLE) / nullif(start_customers, 0) AS retention_rate
FROM counts
