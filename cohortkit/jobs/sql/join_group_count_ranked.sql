SELECT is_target, count,
       CAST(row_number() OVER (ORDER BY count DESC, is_target ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT a.is_target, count(*) AS count
      FROM consumers c LEFT JOIN assignments a ON c.customer_id IS NOT DISTINCT FROM a.customer_id
      GROUP BY a.is_target)
WHERE is_target IS NOT NULL
