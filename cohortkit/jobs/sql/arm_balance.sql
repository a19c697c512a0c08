-- uses: _base
, counts AS (
    SELECT order_created_month,
           count(DISTINCT CASE WHEN is_target = 'control' THEN customer_id END) AS control,
           count(DISTINCT CASE WHEN is_target = 'target' THEN customer_id END) AS target
    FROM joined WHERE order_created_month IS NOT NULL
    GROUP BY order_created_month
)
SELECT order_created_month, control, target,
       CAST(control AS DOUBLE) / nullif(control + target, 0) AS control_share,
       CAST(target AS DOUBLE) / nullif(control + target, 0) AS target_share,
       target - control AS difference,
       CASE WHEN control > 0
            THEN (CAST(target AS DOUBLE) / (control + target))
                 / (CAST(control AS DOUBLE) / (control + target)) - 1 END AS relative_difference
FROM counts
