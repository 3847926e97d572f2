-- One run record per run: attempts, successes, failures in order, rows written by successes, duration.
WITH o AS (SELECT DISTINCT ON (seq) * FROM fetch_outcomes),
runs AS (
  SELECT run_id, max(data_type) AS data_type, min(run_started_at) AS start_time, max(run_finished_at) AS end_time,
         CAST(count(*) FILTER (WHERE symbol IS NOT NULL) AS BIGINT) AS symbols_attempted,
         CAST(count(*) FILTER (WHERE symbol IS NOT NULL AND coalesce(success, false)) AS BIGINT) AS symbols_succeeded,
         coalesce(list({'symbol': symbol, 'reason': CASE WHEN coalesce(reason, '') = '' THEN 'unknown' ELSE reason END}
                       ORDER BY seq) FILTER (WHERE symbol IS NOT NULL AND NOT coalesce(success, false)), []) AS symbols_failed,
         coalesce(sum(CASE WHEN symbol IS NOT NULL AND coalesce(success, false) THEN coalesce(rows_written, 0) END), 0) AS rows_total
  FROM o GROUP BY run_id)
SELECT run_id, data_type, start_time, end_time,
       round_even((epoch_us(end_time) - epoch_us(start_time)) / 1e6, 2) AS duration_seconds,
       symbols_attempted, symbols_succeeded, symbols_failed,
       map([data_type], [CAST(rows_total AS BIGINT)]) AS rows_written
FROM runs
