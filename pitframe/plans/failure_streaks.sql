-- Per symbol: failures since its last success, latest failure time and reason, quarantine at 5.
WITH so AS (SELECT DISTINCT ON (seq) * FROM fetch_outcomes WHERE symbol IS NOT NULL),
last_ok AS (SELECT symbol, max(seq) AS ok_seq FROM so WHERE coalesce(success, false) GROUP BY symbol),
streaks AS (
  SELECT so.symbol, CAST(count(*) AS BIGINT) AS failures,
         arg_max_null(so.ts, so.seq) AS last_failure_ts,
         substring(arg_max_null(so.reason, so.seq), 1, 200) AS last_reason,
         count(*) >= 5 AS quarantined
  FROM so LEFT JOIN last_ok l ON l.symbol = so.symbol
  WHERE NOT coalesce(so.success, false) AND (l.ok_seq IS NULL OR so.seq > l.ok_seq)
  GROUP BY so.symbol)
SELECT symbol, failures, last_failure_ts, last_reason, quarantined FROM streaks
