-- uses: _trial
, tickets AS (
    SELECT is_target, sum(spend)::DOUBLE / nullif(sum(priced), 0) AS ticket, avg(priced) AS mean_priced
    FROM totals GROUP BY is_target
),
long AS (
    SELECT is_target, 'ordered' AS metric, (orders > 0)::INT::DOUBLE AS x, x AS spread FROM totals
    UNION ALL SELECT is_target, 'orders', orders::DOUBLE, orders::DOUBLE FROM totals
    UNION ALL SELECT is_target, 'spend', spend::DOUBLE, spend::DOUBLE FROM totals
    UNION ALL SELECT is_target, 'ticket', ticket, (spend::DOUBLE - ticket * priced) / nullif(mean_priced, 0)
    FROM totals JOIN tickets USING (is_target)
),
arms AS (
    SELECT metric,
           count(*) FILTER (is_target = 'control') AS n_control, count(*) FILTER (is_target = 'target') AS n_target,
           avg(x) FILTER (is_target = 'control') AS mean_control, avg(x) FILTER (is_target = 'target') AS mean_target,
           var_samp(spread) FILTER (is_target = 'control') AS v_control,
           var_samp(spread) FILTER (is_target = 'target') AS v_target
    FROM long GROUP BY metric
)
SELECT metric, n_control, n_target, mean_control, mean_target, mean_target - mean_control AS difference,
       CASE WHEN mean_control > 0 THEN (mean_target - mean_control) / mean_control END AS lift,
       mean_target - mean_control - 1.96 * sqrt(v_target / n_target + v_control / n_control) AS ci_low,
       mean_target - mean_control + 1.96 * sqrt(v_target / n_target + v_control / n_control) AS ci_high
FROM arms
