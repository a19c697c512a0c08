-- uses: _trial
, months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', ts) AS DATE) AS month
    FROM timed WHERE ts IS NOT NULL AND customer_id IN (SELECT customer_id FROM consumers)
),
flagged AS (
    SELECT m.*,
           NOT EXISTS (SELECT 1 FROM months e WHERE e.customer_id = m.customer_id AND e.month < m.month) AS is_new,
           EXISTS (SELECT 1 FROM months e WHERE e.customer_id = m.customer_id
                   AND e.month = m.month - INTERVAL 1 MONTH) AS retained,
           EXISTS (SELECT 1 FROM months e WHERE e.customer_id = m.customer_id
                   AND e.month = m.month + INTERVAL 1 MONTH) AS stays
    FROM months m
),
counts AS (
    SELECT month, is_target, count(*) AS active, count(*) FILTER (is_new) AS new_customers,
           count(*) FILTER (retained) AS retained, count(*) FILTER (NOT is_new AND NOT retained) AS reactivated,
           CASE WHEN month < (SELECT max(month) FROM months) THEN count(*) FILTER (stays) END AS stayed
    FROM flagged JOIN (SELECT DISTINCT customer_id, is_target FROM assignments WHERE is_target IS NOT NULL) a
         USING (customer_id)
    GROUP BY month, is_target
)
SELECT *, stayed / active AS stay_rate FROM counts
