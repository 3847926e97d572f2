-- 1-based publication order of every clean vintage within its period.
WITH first_copy AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, date, realtime_start
                                 ORDER BY landed_at, extract_id, value ASC NULLS LAST) AS rn
    FROM vintage_obs) WHERE rn = 1),
clean AS (
  SELECT series_id, date AS period_start_date, realtime_start AS report_date, value
  FROM first_copy WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) LIKE '%nan'))
SELECT series_id, period_start_date, report_date,
       CAST(row_number() OVER (PARTITION BY series_id, period_start_date ORDER BY report_date) AS INTEGER) AS revision_rank
FROM clean
