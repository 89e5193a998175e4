-- Files whose line sequence repeats a file that landed earlier.
WITH c AS (
  SELECT file_name, max(landed_at) AS landed_at, list(line ORDER BY line_no) AS content
  FROM sales_drop_lines GROUP BY file_name
), o AS (
  SELECT *,
         first_value(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS original_file,
         first_value(landed_at) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS original_landed_at
  FROM c
)
SELECT file_name, original_file, landed_at, original_landed_at FROM o WHERE file_name <> original_file
