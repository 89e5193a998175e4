-- Per landed file: landing time, lines, records, rejected lines, date codes covered.
WITH {parsed_lines}
SELECT file_name, max(landed_at) AS landed_at, count(*) AS n_lines,
       count(*) FILTER (WHERE kind = 'record') AS n_records,
       count(*) FILTER (WHERE kind = 'rejected') AS n_rejected,
       min(Date_ID) FILTER (WHERE kind = 'record' AND regexp_full_match(Date_ID, 'DT[0-9]{5}')) AS min_date_id,
       max(Date_ID) FILTER (WHERE kind = 'record' AND regexp_full_match(Date_ID, 'DT[0-9]{5}')) AS max_date_id
FROM p GROUP BY file_name
