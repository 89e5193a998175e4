-- Load log per stage: runs, empty batches, repeated values, current mark.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY stage, last_value ORDER BY recorded_at, run_id) AS rn
  FROM load_watermarks
)
SELECT stage, count(*) AS n_runs, count(*) FILTER (WHERE last_value IS NULL) AS n_null,
       count(*) FILTER (WHERE last_value IS NOT NULL AND rn > 1) AS n_repeats,
       max(last_value) AS last_value, max(recorded_at) AS last_recorded_at
FROM r GROUP BY stage
