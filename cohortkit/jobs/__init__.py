"""Jobs taking (spark, tables_dir): analysis over landed tables, ingest of raw feeds and exports, and key checks."""
