-- Per dataset: last update, age in days at 2027-01-01 and staleness against its limit.
WITH stats AS (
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
SELECT dataset, last_update, age_days, limit_days, is_stale FROM fresh
