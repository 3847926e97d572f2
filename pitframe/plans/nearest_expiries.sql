-- The four earliest valid expiries per symbol and snapshot.
WITH chains AS (SELECT *, CASE WHEN regexp_matches(expiry, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(expiry AS DATE) END AS expiry_date FROM option_chains),
nearest AS (
  SELECT * FROM (SELECT symbol, snapshot_date, expiry,
                        CAST(dense_rank() OVER (PARTITION BY symbol, snapshot_date ORDER BY expiry) AS INTEGER) AS rank
                 FROM (SELECT DISTINCT symbol, snapshot_date, expiry_date AS expiry FROM chains WHERE expiry_date IS NOT NULL))
  WHERE rank <= 4)
SELECT symbol, snapshot_date, expiry, rank FROM nearest
