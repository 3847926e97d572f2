-- First and current value of every macro period, compared per series.
WITH vintages AS (
WITH first_copy AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, date, realtime_start
                                 ORDER BY landed_at, extract_id, value ASC NULLS LAST) AS rn
    FROM vintage_obs) WHERE rn = 1),
clean AS (
  SELECT series_id, date AS period_start_date, realtime_start AS report_date, value
  FROM first_copy WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) LIKE '%nan'))
SELECT series_id, period_start_date, report_date, value,
       CAST(row_number() OVER w AS INTEGER) AS revision_rank,
       value - lag(value) OVER w AS value_change,
       CASE WHEN lag(value) OVER w = 0 THEN NULL
            ELSE (value / lag(value) OVER w - 1) * 100 END AS value_change_pct
FROM clean WINDOW w AS (PARTITION BY series_id, period_start_date ORDER BY report_date)
), ends AS (
  SELECT DISTINCT series_id, period_start_date, first_value(value) OVER w AS first, last_value(value) OVER w AS current,
         min(report_date) OVER w AS published
  FROM vintages WINDOW w AS (PARTITION BY series_id, period_start_date ORDER BY report_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT series_id, count(*) AS periods, count(*) FILTER (current <> first) AS revised_periods,
       avg(abs(current - first)) AS mean_abs_revision, max(abs(current - first)) AS max_abs_revision,
       avg(date_diff('day', period_start_date, published)) AS mean_lag_days
FROM ends GROUP BY series_id
