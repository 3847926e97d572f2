-- Per series: resume point of the next extract (last report date minus lookback, or bootstrap).
WITH last AS (
  SELECT series_id, max(realtime_start) FILTER (WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) LIKE '%nan')) AS last_report_date
  FROM vintage_obs GROUP BY series_id),
s AS (
  SELECT coalesce(l.series_id, r.series_id) AS series_id, l.last_report_date,
         CAST(coalesce(r.lookback_days, 7) AS INTEGER) AS lookback_days
  FROM last l FULL OUTER JOIN series_registry r ON l.series_id = r.series_id)
SELECT series_id, last_report_date, lookback_days,
       CASE WHEN last_report_date IS NULL THEN DATE '1990-01-01'
            ELSE CAST(last_report_date - lookback_days AS DATE) END AS resume_from,
       CASE WHEN last_report_date IS NULL THEN 'bootstrap' ELSE 'incremental' END AS mode
FROM s
