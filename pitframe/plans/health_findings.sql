-- Fixed health rules over datasets, runs and symbols as one findings list.
WITH o AS (SELECT DISTINCT ON (seq) * FROM fetch_outcomes),
runs AS (
  SELECT run_id, max(data_type) AS data_type, min(run_started_at) AS start_time, max(run_finished_at) AS end_time,
         CAST(count(*) FILTER (WHERE symbol IS NOT NULL) AS BIGINT) AS symbols_attempted,
         CAST(count(*) FILTER (WHERE symbol IS NOT NULL AND coalesce(success, false)) AS BIGINT) AS symbols_succeeded,
         coalesce(list({'symbol': symbol, 'reason': CASE WHEN coalesce(reason, '') = '' THEN 'unknown' ELSE reason END}
                       ORDER BY seq) FILTER (WHERE symbol IS NOT NULL AND NOT coalesce(success, false)), []) AS symbols_failed,
         coalesce(sum(CASE WHEN symbol IS NOT NULL AND coalesce(success, false) THEN coalesce(rows_written, 0) END), 0) AS rows_total
  FROM o GROUP BY run_id),
so AS (SELECT DISTINCT ON (seq) * FROM fetch_outcomes WHERE symbol IS NOT NULL),
last_ok AS (SELECT symbol, max(seq) AS ok_seq FROM so WHERE coalesce(success, false) GROUP BY symbol),
streaks AS (
  SELECT so.symbol, CAST(count(*) AS BIGINT) AS failures,
         arg_max_null(so.ts, so.seq) AS last_failure_ts,
         substring(arg_max_null(so.reason, so.seq), 1, 200) AS last_reason,
         count(*) >= 5 AS quarantined
  FROM so LEFT JOIN last_ok l ON l.symbol = so.symbol
  WHERE NOT coalesce(so.success, false) AND (l.ok_seq IS NULL OR so.seq > l.ok_seq)
  GROUP BY so.symbol),
stats AS (
  SELECT 'ohlcv' AS dataset, max(landed_at) AS last_update, count(*) AS n, 2 AS limit_days FROM price_bars
  UNION ALL SELECT 'options', max(landed_at), count(*), 14 FROM option_chains
  UNION ALL SELECT 'fundamentals', max(collected_at), count(*), 35 FROM quote_payloads
  UNION ALL SELECT 'macro', max(landed_at), count(*), 7 FROM vintage_obs),
fresh AS (
  SELECT dataset, last_update,
         (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_update)) / 86400e6 AS age_days,
         CAST(limit_days AS INTEGER) AS limit_days,
         coalesce((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_update)) / 86400e6 > limit_days, true) AS is_stale,
         n
  FROM stats)
SELECT DISTINCT * FROM (
  SELECT 'stale_dataset' AS finding, dataset AS subject FROM fresh WHERE is_stale
  UNION ALL SELECT 'quarantined', symbol FROM streaks WHERE quarantined
  UNION ALL SELECT 'high_failure_rate', run_id FROM runs
            WHERE symbols_attempted > 0 AND (symbols_attempted - symbols_succeeded) / symbols_attempted > 0.10
  UNION ALL SELECT 'repeat_failure', symbol FROM so WHERE NOT coalesce(success, false)
            GROUP BY symbol HAVING count(DISTINCT run_id) > 1
  UNION ALL SELECT 'empty_run', run_id FROM runs WHERE symbols_attempted = 0
  UNION ALL SELECT 'empty_dataset', dataset FROM fresh WHERE n = 0)
