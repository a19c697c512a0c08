SELECT count(*) FILTER (WHERE NOT regexp_matches(line, '^\s*$')) AS records,
       count(DISTINCT file_name) AS files,
       count(*) FILTER (WHERE regexp_matches(line, '^\s*$')) AS blank_lines
FROM order_feed
