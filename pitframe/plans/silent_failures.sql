-- Runs that produced nothing without raising: per (run, rule).
WITH o AS (SELECT DISTINCT ON (seq) * FROM fetch_outcomes),
runs AS (
  SELECT run_id, max(data_type) AS data_type, min(run_started_at) AS start_time, max(run_finished_at) AS end_time,
         CAST(count(*) FILTER (WHERE symbol IS NOT NULL) AS BIGINT) AS symbols_attempted,
         CAST(count(*) FILTER (WHERE symbol IS NOT NULL AND coalesce(success, false)) AS BIGINT) AS symbols_succeeded,
         coalesce(list({'symbol': symbol, 'reason': CASE WHEN coalesce(reason, '') = '' THEN 'unknown' ELSE reason END}
                       ORDER BY seq) FILTER (WHERE symbol IS NOT NULL AND NOT coalesce(success, false)), []) AS symbols_failed,
         coalesce(sum(CASE WHEN symbol IS NOT NULL AND coalesce(success, false) THEN coalesce(rows_written, 0) END), 0) AS rows_total
  FROM o GROUP BY run_id),
r AS (SELECT *, lag(start_time) OVER (PARTITION BY data_type ORDER BY start_time, run_id) AS prev_start FROM runs)
SELECT run_id, 'onboard_no_success' AS rule, start_time FROM r
WHERE data_type = 'ohlcv_onboard' AND symbols_attempted > 0 AND symbols_succeeded = 0
UNION ALL
SELECT run_id, 'update_no_rows', start_time FROM r
WHERE data_type = 'ohlcv' AND symbols_attempted > 0 AND rows_total = 0
  AND CAST(start_time AS DATE) - CAST(prev_start AS DATE) >= 2
UNION ALL
SELECT run_id, 'options_no_data', start_time FROM r
WHERE data_type = 'options' AND symbols_attempted > 0 AND rows_total = 0
