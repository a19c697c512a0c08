WITH
consumer_arms AS (
    SELECT c.customer_id, a.is_target
    FROM consumers c
    LEFT JOIN (SELECT customer_id, is_target FROM assignments WHERE customer_id IS NOT NULL) a
      ON c.customer_id = a.customer_id
),
joined AS (
    SELECT o.customer_id, o.origin_platform, o.order_total_amount, ca.is_target,
           CAST(month(try_cast(o.order_created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS INTEGER)
               AS order_created_month
    FROM delivery_orders o
    JOIN consumer_arms ca ON o.customer_id = ca.customer_id
),
cm AS (
    SELECT customer_id, is_target, order_created_month, origin_platform,
           count(*) AS month_orders,
           coalesce(CAST(sum(CAST(order_total_amount AS DECIMAL(38,6))) AS DOUBLE), 0.0) AS month_amount
    FROM joined
    WHERE is_target IS NOT NULL AND order_created_month IS NOT NULL
    GROUP BY customer_id, is_target, order_created_month, origin_platform
),
cohort AS (
    SELECT DISTINCT customer_id, origin_platform FROM cm WHERE order_created_month = 12
),
population AS (
    SELECT cm.* FROM cm
    WHERE cm.order_created_month = 1 AND cm.is_target IN ('control', 'target')
      AND EXISTS (SELECT 1 FROM cohort k WHERE k.customer_id = cm.customer_id
                    AND k.origin_platform IS NOT DISTINCT FROM cm.origin_platform)
),
metric_values AS (
    SELECT origin_platform, 'month_amount' AS metric, is_target, CAST(month_amount AS DOUBLE) AS x FROM population
    UNION ALL
    SELECT origin_platform, 'month_orders' AS metric, is_target, CAST(month_orders AS DOUBLE) AS x FROM population
),
moments AS (
    SELECT origin_platform, metric,
           count(*) FILTER (WHERE is_target = 'control') AS rows_c,
           count(*) FILTER (WHERE is_target = 'target') AS rows_t,
           count(x) FILTER (WHERE is_target = 'control') AS n_c,
           count(x) FILTER (WHERE is_target = 'target') AS n_t,
           CAST(sum(CAST(x AS DECIMAL(38,6))) FILTER (WHERE is_target = 'control') AS DOUBLE)
               / nullif(count(x) FILTER (WHERE is_target = 'control'), 0) AS mean_c,
           CAST(sum(CAST(x AS DECIMAL(38,6))) FILTER (WHERE is_target = 'target') AS DOUBLE)
               / nullif(count(x) FILTER (WHERE is_target = 'target'), 0) AS mean_t,
           var_samp(x) FILTER (WHERE is_target = 'control') AS var_c,
           var_samp(x) FILTER (WHERE is_target = 'target') AS var_t
    FROM metric_values
    GROUP BY origin_platform, metric
),
welch AS (
    SELECT *,
           CASE WHEN n_t >= 2 AND n_c >= 2 AND var_t / n_t + var_c / n_c > 0
                THEN (mean_t - mean_c) / sqrt(var_t / n_t + var_c / n_c) END AS t,
           CASE WHEN n_t >= 2 AND n_c >= 2 AND var_t / n_t + var_c / n_c > 0
                THEN power(var_t / n_t + var_c / n_c, 2)
                     / (power(var_t / n_t, 2) / (n_t - 1) + power(var_c / n_c, 2) / (n_c - 1)) END AS df
    FROM moments
),
-- P(T_df > t) by Simpson's rule on the t density over [0, |t|], 2000 intervals.
simpson AS (
    SELECT w.origin_platform, w.metric,
           sum(CASE WHEN k.k = 0 OR k.k = 2000 THEN 1 WHEN k.k % 2 = 1 THEN 4 ELSE 2 END
               * exp(lgamma((w.df + 1) / 2) - lgamma(w.df / 2)) / sqrt(w.df * pi())
               * power(1 + power(k.k * abs(w.t) / 2000, 2) / w.df, -(w.df + 1) / 2))
           * (abs(w.t) / 2000) / 3 AS area
    FROM welch w, range(0, 2001) AS k(k)
    WHERE w.t IS NOT NULL
    GROUP BY w.origin_platform, w.metric, w.t, w.df
)
SELECT w.origin_platform, w.metric,
       CASE WHEN w.rows_c > 0 AND w.rows_t > 0 THEN 'ok' ELSE 'missing_arm' END AS status,
       w.n_c AS n_control, w.n_t AS n_target,
       CASE WHEN w.rows_c > 0 AND w.rows_t > 0 THEN w.mean_c END AS mean_control,
       CASE WHEN w.rows_c > 0 AND w.rows_t > 0 THEN w.mean_t END AS mean_target,
       CASE WHEN w.rows_c > 0 AND w.rows_t > 0 AND w.mean_c > 0
            THEN w.mean_t / w.mean_c - 1 END AS lift,
       CASE WHEN w.rows_c > 0 AND w.rows_t > 0 THEN w.t END AS t,
       CASE WHEN w.rows_c > 0 AND w.rows_t > 0 THEN w.df END AS df,
       CASE WHEN w.rows_c > 0 AND w.rows_t > 0 AND w.t IS NOT NULL
            THEN 0.5 - sign(w.t) * s.area END AS p_value,
       CASE WHEN w.rows_c > 0 AND w.rows_t > 0 AND w.t IS NOT NULL
            THEN 0.5 - sign(w.t) * s.area < 0.05 END AS significant
FROM welch w
LEFT JOIN simpson s ON s.metric = w.metric AND s.origin_platform IS NOT DISTINCT FROM w.origin_platform
