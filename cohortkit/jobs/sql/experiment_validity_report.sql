WITH labels AS (
    SELECT customer_id, count(DISTINCT is_target) AS n, min(is_target) AS label,
           customer_id IN (SELECT customer_id FROM consumers WHERE customer_id IS NOT NULL) AS known
    FROM assignments WHERE customer_id IS NOT NULL AND is_target IS NOT NULL GROUP BY customer_id
),
checks AS (
    SELECT 'both_arms' AS check_name, count(*) FILTER (n > 1) AS affected, count(*) AS total FROM labels
    UNION ALL SELECT 'unknown_customer', count(*) FILTER (NOT known), count(*) FROM labels
    UNION ALL SELECT 'unassigned', count(DISTINCT customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM labels)),
                     count(DISTINCT customer_id) FROM consumers
    UNION ALL SELECT 'lost_id', count(*) FILTER (customer_id IS NULL), count(*) FROM assignments
    UNION ALL SELECT 'uneven_split',
                     abs(count(*) FILTER (label = 'target') - count(*) FILTER (label = 'control')),
                     count(*) FILTER (label IN ('target', 'control')) FROM labels WHERE known AND n = 1
),
tested AS (
    SELECT *, affected::DOUBLE / nullif(total, 0) AS share,
           CASE WHEN check_name = 'uneven_split' AND total > 0 THEN affected / sqrt(total) END AS z
    FROM checks
)
SELECT check_name, affected, total, share,
       CASE WHEN z IS NOT NULL THEN 1 - 2 * exp(-z * z / 2) / sqrt(2 * pi()) * list_sum(list_transform(range(0, 200),
           lambda i: z ** (2 * i + 1) / list_product(list_transform(range(0, i + 1), lambda j: (2 * j + 1)::DOUBLE)))) END AS p_value
FROM tested
