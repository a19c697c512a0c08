-- uses: _base
, fences AS (
    SELECT order_created_month, is_target,
           quantile_cont(month_amount, 0.25) AS q1,
           quantile_cont(month_amount, 0.5) AS median,
           quantile_cont(month_amount, 0.75) AS q3
    FROM cm GROUP BY order_created_month, is_target
)
SELECT f.order_created_month, f.is_target, count(*) AS rows, f.q1, f.median, f.q3,
       min(CASE WHEN c.month_amount >= f.q1 - 1.5 * (f.q3 - f.q1) THEN c.month_amount END)
           AS lower_whisker,
       max(CASE WHEN c.month_amount <= f.q3 + 1.5 * (f.q3 - f.q1) THEN c.month_amount END)
           AS upper_whisker,
       count(*) FILTER (WHERE c.month_amount < f.q1 - 1.5 * (f.q3 - f.q1)
                           OR c.month_amount > f.q3 + 1.5 * (f.q3 - f.q1)) AS outliers
FROM cm c
JOIN fences f ON f.order_created_month = c.order_created_month AND f.is_target = c.is_target
GROUP BY f.order_created_month, f.is_target, f.q1, f.median, f.q3
