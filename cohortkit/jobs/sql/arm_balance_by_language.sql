WITH
consumer_arms AS (
    SELECT c.customer_id, a.is_target
    FROM consumers c
    LEFT JOIN (SELECT customer_id, is_target FROM assignments WHERE customer_id IS NOT NULL) a
      ON c.customer_id = a.customer_id
),
languages AS (
    SELECT DISTINCT customer_id, lower(trim(language)) AS language FROM consumers
),
counts AS (
    SELECT l.language,
           count(DISTINCT CASE WHEN ca.is_target = 'control' THEN ca.customer_id END) AS control,
           count(DISTINCT CASE WHEN ca.is_target = 'target' THEN ca.customer_id END) AS target
    FROM consumer_arms ca
    JOIN languages l ON l.customer_id = ca.customer_id
    WHERE l.language IS NOT NULL
    GROUP BY l.language
)
SELECT language, control, target,
       CAST(control AS DOUBLE) / nullif(control + target, 0) AS control_share,
       CAST(target AS DOUBLE) / nullif(control + target, 0) AS target_share,
       target - control AS difference,
       CASE WHEN control > 0
            THEN (CAST(target AS DOUBLE) / (control + target))
                 / (CAST(control AS DOUBLE) / (control + target)) - 1 END AS relative_difference
FROM counts
