-- Last day each clean vintage is current: the day before the next report date of its period.
WITH first_copy AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, date, realtime_start
                                 ORDER BY landed_at, extract_id, value ASC NULLS LAST) AS rn
    FROM vintage_obs) WHERE rn = 1),
clean AS (
  SELECT series_id, date AS period_start_date, realtime_start AS report_date, value
  FROM first_copy WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) LIKE '%nan'))
SELECT series_id, period_start_date, report_date, value,
       CAST(coalesce(lead(report_date) OVER w - 1, DATE '9999-12-31') AS DATE) AS valid_to_date
FROM clean WINDOW w AS (PARTITION BY series_id, period_start_date ORDER BY report_date)
