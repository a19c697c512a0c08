-- uses: _trial
, long AS (
    SELECT is_target, 'orders' AS metric, orders::DOUBLE AS x FROM totals
    UNION ALL SELECT is_target, 'spend', round(spend, 2)::DOUBLE FROM totals
),
valued AS (
    SELECT metric, x, count(*)::DOUBLE AS m, count(*) FILTER (is_target = 'control')::DOUBLE AS c,
           count(*) FILTER (is_target = 'target')::DOUBLE AS t
    FROM long GROUP BY metric, x
),
below AS (
    SELECT *, sum(c) OVER (PARTITION BY metric ORDER BY x) - c AS c_below FROM valued
),
sums AS (
    SELECT metric, sum(c) AS c, sum(t) AS t, sum(t * (c_below + c / 2)) AS u, sum(m * m * m - m) AS k, count(*) AS n_values
    FROM below GROUP BY metric
),
tested AS (
    SELECT *, c + t AS n,
           CASE WHEN c > 0 AND t > 0 AND n_values > 1
                THEN (u - c * t / 2) / sqrt(c * t / 12 * (c + t + 1 - k / ((c + t) * (c + t - 1)))) END AS z
    FROM sums
),
-- The normal tail, by the power series of the distribution function.
tails AS (
    SELECT *, CASE WHEN z IS NOT NULL THEN 0.5 - exp(-z * z / 2) / sqrt(2 * pi()) * list_sum(list_transform(range(0, 200),
        lambda i: z ** (2 * i + 1) / list_product(list_transform(range(0, i + 1), lambda j: (2 * j + 1)::DOUBLE)))) END AS p
    FROM tested
)
SELECT metric, CAST(c AS BIGINT) AS n_control, CAST(t AS BIGINT) AS n_target, u / nullif(c * t, 0) AS win_share, z,
       p AS p_value, p < 0.05 AS significant
FROM tails
