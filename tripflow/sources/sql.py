"""DuckDB SQL equivalents of the file delivery queries."""

ACCEPTED_NAME = "suffix(file_name, '.parquet') AND NOT contains(file_name, '/')"

TARGET_DIR = """'raw_data/' || coalesce(
    nullif(regexp_extract(lower(file_name), '^(yellow|green|fhvhv|fhv)'), '') || '_trip', 'misc') || '/'"""

ROUTE_FILES = f"""
SELECT file_name, {TARGET_DIR} AS target_dir, count(*) AS deliveries, max(delivered_at) AS delivered_at
FROM inbox_files
WHERE {ACCEPTED_NAME}
GROUP BY file_name
"""
