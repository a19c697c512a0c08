SELECT is_target, count, CAST(row_number() OVER (ORDER BY is_target) AS INTEGER) AS position
FROM (SELECT a.is_target, count(*) AS count
      FROM assignments a JOIN consumers c ON a.customer_id IS NOT DISTINCT FROM c.customer_id
      WHERE a.is_target IS NOT NULL
      GROUP BY a.is_target)
