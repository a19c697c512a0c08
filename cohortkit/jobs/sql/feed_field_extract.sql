-- uses: _feed
SELECT file_name, line_no, json_extract_string(line, '$.customer_id') AS customer_id
FROM objects
