-- Final macro table after loading every landed extract: equal to normalising all of them at once.
WITH first_copy AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, date, realtime_start
                                 ORDER BY landed_at, extract_id, value ASC NULLS LAST) AS rn
    FROM vintage_obs) WHERE rn = 1),
clean AS (
  SELECT series_id, date AS period_start_date, realtime_start AS report_date, value, landed_at
  FROM first_copy WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) LIKE '%nan')),
derived AS (
  SELECT *, CAST(coalesce(lead(report_date) OVER w - 1, DATE '9999-12-31') AS DATE) AS valid_to_date,
         CAST(row_number() OVER w AS INTEGER) AS revision_rank
  FROM clean WINDOW w AS (PARTITION BY series_id, period_start_date ORDER BY report_date))
SELECT d.series_id, d.value, d.valid_to_date, d.revision_rank, r.release_name,
       d.period_start_date, d.period_start_date AS period_end_date, d.report_date,
       'post-market' AS report_time_marker, 'fred' AS source, now() AS collected_at
FROM derived d LEFT JOIN series_registry r ON r.series_id = d.series_id
