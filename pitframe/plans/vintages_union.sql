-- One archive row per (series_id, date, realtime_start): the first landed copy wins.
SELECT series_id, date, realtime_start, value
FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, date, realtime_start
                               ORDER BY landed_at, extract_id, value ASC NULLS LAST) AS rn
  FROM vintage_obs)
WHERE rn = 1
