-- uses: _feed
SELECT * FROM typed WHERE file_name NOT IN (SELECT file_name FROM bad_files)
