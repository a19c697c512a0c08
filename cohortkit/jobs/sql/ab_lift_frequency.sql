-- uses: _base
, population AS (
    SELECT * FROM cm
    WHERE order_created_month = 1 AND is_target IN ('control', 'target')
      AND customer_id IN (SELECT customer_id FROM cohort)
),
metric_values AS (
    SELECT 'month_amount' AS metric, is_target, CAST(month_amount AS DOUBLE) AS x FROM population
    UNION ALL
    SELECT 'month_orders' AS metric, is_target, CAST(month_orders AS DOUBLE) AS x FROM population
),
metrics AS (
    SELECT * FROM (VALUES ('month_orders')) AS v(metric)
),
moments AS (
    SELECT m.metric,
           count(*) FILTER (WHERE mv.is_target = 'control') AS rows_c,
           count(*) FILTER (WHERE mv.is_target = 'target') AS rows_t,
           count(mv.x) FILTER (WHERE mv.is_target = 'control') AS n_c,
           count(mv.x) FILTER (WHERE mv.is_target = 'target') AS n_t,
           CAST(sum(CAST(mv.x AS DECIMAL(38,6))) FILTER (WHERE mv.is_target = 'control') AS DOUBLE)
               / nullif(count(mv.x) FILTER (WHERE mv.is_target = 'control'), 0) AS mean_c,
           CAST(sum(CAST(mv.x AS DECIMAL(38,6))) FILTER (WHERE mv.is_target = 'target') AS DOUBLE)
               / nullif(count(mv.x) FILTER (WHERE mv.is_target = 'target'), 0) AS mean_t,
           var_samp(mv.x) FILTER (WHERE mv.is_target = 'control') AS var_c,
           var_samp(mv.x) FILTER (WHERE mv.is_target = 'target') AS var_t
    FROM metrics m LEFT JOIN metric_values mv ON mv.metric = m.metric
    GROUP BY m.metric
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
    SELECT w.metric,
           sum(CASE WHEN k.k = 0 OR k.k = 2000 THEN 1 WHEN k.k % 2 = 1 THEN 4 ELSE 2 END
               * exp(lgamma((w.df + 1) / 2) - lgamma(w.df / 2)) / sqrt(w.df * pi())
               * power(1 + power(k.k * abs(w.t) / 2000, 2) / w.df, -(w.df + 1) / 2))
           * (abs(w.t) / 2000) / 3 AS area
    FROM welch w, range(0, 2001) AS k(k)
    WHERE w.t IS NOT NULL
    GROUP BY w.metric, w.t, w.df
)
SELECT w.metric,
       CASE WHEN w.rows_c > 0 AND w.rows_t > 0 THEN 'ok' ELSE 'missing_arm' END AS status,
       CASE WHEN w.rows_c > 0 AND w.rows_t > 0 THEN w.mean_c END AS mean_control,
       CASE WHEN w.rows_c > 0 AND w.rows_t > 0 THEN w.mean_t END AS mean_target,
       CASE WHEN w.rows_c > 0 AND w.rows_t > 0 AND w.mean_c > 0
            THEN w.mean_t / w.mean_c - 1 END AS lift
FROM welch w
