-- uses: _trial
, own AS (
    SELECT p.customer_id, p.is_target, CAST(t.ts AS DATE) AS day, t.order_total_amount AS amount
    FROM population p JOIN timed t USING (customer_id) WHERE t.ts IS NOT NULL
),
days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM own
),
sums AS (
    SELECT d.day,
           count(DISTINCT o.customer_id) FILTER (o.is_target = 'control') AS customers_control,
           count(DISTINCT o.customer_id) FILTER (o.is_target = 'target') AS customers_target,
           coalesce(sum(o.amount) FILTER (o.is_target = 'control'), 0)
               / (SELECT nullif(count(*), 0) FROM population WHERE is_target = 'control') AS spend_control,
           coalesce(sum(o.amount) FILTER (o.is_target = 'target'), 0)
               / (SELECT nullif(count(*), 0) FROM population WHERE is_target = 'target') AS spend_target
    FROM days d JOIN own o ON o.day <= d.day
    GROUP BY d.day
)
SELECT *, CASE WHEN spend_control > 0 THEN spend_target / spend_control - 1 END AS lift FROM sums
