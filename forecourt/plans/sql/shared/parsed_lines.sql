-- Landed CSV lines as rows of p, with their kind (header, empty, record or rejected).
c AS (
  SELECT file_name, line_no, line, landed_at,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(line, '\r$', '') END AS clean
  FROM sales_drop_lines
), s AS (
  SELECT *, regexp_full_match(',' || clean, '(?:,(?:"(?:[^"]|"")*"|[^,"]*)){12}') AS shaped,
         CASE WHEN regexp_full_match(',' || clean, '(?:,(?:"(?:[^"]|"")*"|[^,"]*)){12}')
              THEN regexp_extract_all(',' || clean, ',("(?:[^"]|"")*"|[^,"]*)', 1) END AS raw
  FROM c
), t AS (
  SELECT file_name, line_no, line, landed_at, clean, shaped,
         CASE WHEN raw[1] = '' THEN NULL WHEN starts_with(raw[1], '"') THEN replace(substring(raw[1], 2, length(raw[1]) - 2), '""', '"') ELSE raw[1] END AS t_Branch_ID,
         CASE WHEN raw[2] = '' THEN NULL WHEN starts_with(raw[2], '"') THEN replace(substring(raw[2], 2, length(raw[2]) - 2), '""', '"') ELSE raw[2] END AS t_Dealer_ID,
         CASE WHEN raw[3] = '' THEN NULL WHEN starts_with(raw[3], '"') THEN replace(substring(raw[3], 2, length(raw[3]) - 2), '""', '"') ELSE raw[3] END AS t_Model_ID,
         CASE WHEN raw[4] = '' THEN NULL WHEN starts_with(raw[4], '"') THEN replace(substring(raw[4], 2, length(raw[4]) - 2), '""', '"') ELSE raw[4] END AS t_Revenue,
         CASE WHEN raw[5] = '' THEN NULL WHEN starts_with(raw[5], '"') THEN replace(substring(raw[5], 2, length(raw[5]) - 2), '""', '"') ELSE raw[5] END AS t_Units_Sold,
         CASE WHEN raw[6] = '' THEN NULL WHEN starts_with(raw[6], '"') THEN replace(substring(raw[6], 2, length(raw[6]) - 2), '""', '"') ELSE raw[6] END AS t_Date_ID,
         CASE WHEN raw[7] = '' THEN NULL WHEN starts_with(raw[7], '"') THEN replace(substring(raw[7], 2, length(raw[7]) - 2), '""', '"') ELSE raw[7] END AS t_Day,
         CASE WHEN raw[8] = '' THEN NULL WHEN starts_with(raw[8], '"') THEN replace(substring(raw[8], 2, length(raw[8]) - 2), '""', '"') ELSE raw[8] END AS t_Month,
         CASE WHEN raw[9] = '' THEN NULL WHEN starts_with(raw[9], '"') THEN replace(substring(raw[9], 2, length(raw[9]) - 2), '""', '"') ELSE raw[9] END AS t_Year,
         CASE WHEN raw[10] = '' THEN NULL WHEN starts_with(raw[10], '"') THEN replace(substring(raw[10], 2, length(raw[10]) - 2), '""', '"') ELSE raw[10] END AS t_BranchName,
         CASE WHEN raw[11] = '' THEN NULL WHEN starts_with(raw[11], '"') THEN replace(substring(raw[11], 2, length(raw[11]) - 2), '""', '"') ELSE raw[11] END AS t_DealerName,
         CASE WHEN raw[12] = '' THEN NULL WHEN starts_with(raw[12], '"') THEN replace(substring(raw[12], 2, length(raw[12]) - 2), '""', '"') ELSE raw[12] END AS t_Product_Name
  FROM s
), p AS (
  SELECT file_name, line_no, line, landed_at,
         CASE WHEN line_no = 1 THEN 'header'
              WHEN clean = '' THEN 'empty'
              WHEN shaped AND (t_Revenue IS NULL OR (regexp_full_match(t_Revenue, '[+-]?[0-9]+') AND TRY_CAST(t_Revenue AS BIGINT) IS NOT NULL))
           AND (t_Units_Sold IS NULL OR (regexp_full_match(t_Units_Sold, '[+-]?[0-9]+') AND TRY_CAST(t_Units_Sold AS BIGINT) IS NOT NULL))
           AND (t_Day IS NULL OR (regexp_full_match(t_Day, '[+-]?[0-9]+') AND TRY_CAST(t_Day AS INTEGER) IS NOT NULL))
           AND (t_Month IS NULL OR (regexp_full_match(t_Month, '[+-]?[0-9]+') AND TRY_CAST(t_Month AS INTEGER) IS NOT NULL))
           AND (t_Year IS NULL OR (regexp_full_match(t_Year, '[+-]?[0-9]+') AND TRY_CAST(t_Year AS INTEGER) IS NOT NULL)) THEN 'record'
              ELSE 'rejected' END AS kind,
         CASE WHEN NOT shaped THEN 'field_count' ELSE 'bad_number' END AS bad_reason,
         t_Branch_ID AS Branch_ID,
         t_Dealer_ID AS Dealer_ID,
         t_Model_ID AS Model_ID,
         TRY_CAST(t_Revenue AS BIGINT) AS Revenue,
         TRY_CAST(t_Units_Sold AS BIGINT) AS Units_Sold,
         t_Date_ID AS Date_ID,
         TRY_CAST(t_Day AS INTEGER) AS Day,
         TRY_CAST(t_Month AS INTEGER) AS Month,
         TRY_CAST(t_Year AS INTEGER) AS Year,
         t_BranchName AS BranchName,
         t_DealerName AS DealerName,
         t_Product_Name AS Product_Name
  FROM t
)
