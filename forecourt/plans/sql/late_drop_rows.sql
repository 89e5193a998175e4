-- Landed records at or below the bronze mark recorded before they landed.
WITH {parsed_lines}, r AS (
  SELECT p.file_name, p.line_no, p.Date_ID, p.landed_at,
         (SELECT max(last_value) FROM load_watermarks m
          WHERE m.stage = 'bronze' AND m.last_value IS NOT NULL AND m.recorded_at <= p.landed_at) AS wm
  FROM p WHERE kind = 'record'
)
SELECT file_name, line_no, Date_ID, landed_at, wm FROM r
WHERE wm IS NOT NULL AND regexp_full_match(Date_ID, 'DT[0-9]{5}') AND Date_ID <= wm
