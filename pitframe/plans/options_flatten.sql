-- One row per option contract of every chain with a valid expiry.
WITH chains AS (SELECT *, CASE WHEN regexp_matches(expiry, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(expiry AS DATE) END AS expiry_date FROM option_chains),
sides AS (
  SELECT snapshot_date, symbol, expiry_date AS expiry, landed_at, unnest(calls) AS c, 'call' AS option_type
  FROM chains WHERE expiry_date IS NOT NULL
  UNION ALL
  SELECT snapshot_date, symbol, expiry_date AS expiry, landed_at, unnest(puts) AS c, 'put' AS option_type
  FROM chains WHERE expiry_date IS NOT NULL),
flat AS (
  SELECT snapshot_date, symbol, expiry, CASE WHEN CAST(c.strike AS VARCHAR) LIKE '%nan' THEN NULL ELSE c.strike END AS strike, option_type,
         CASE WHEN CAST(c.lastPrice AS VARCHAR) LIKE '%nan' THEN NULL ELSE c.lastPrice END AS last_price, CASE WHEN CAST(c.bid AS VARCHAR) LIKE '%nan' THEN NULL ELSE c.bid END AS bid, CASE WHEN CAST(c.ask AS VARCHAR) LIKE '%nan' THEN NULL ELSE c.ask END AS ask,
         CASE WHEN CAST(c.volume AS VARCHAR) LIKE '%nan' THEN NULL ELSE c.volume END AS volume, CASE WHEN CAST(c.openInterest AS VARCHAR) LIKE '%nan' THEN NULL ELSE c.openInterest END AS open_interest,
         CASE WHEN CAST(c.impliedVolatility AS VARCHAR) LIKE '%nan' THEN NULL ELSE c.impliedVolatility END AS implied_vol, c.inTheMoney AS in_the_money, landed_at
  FROM sides)
SELECT snapshot_date, symbol, expiry, strike, option_type, last_price, bid, ask, volume, open_interest, implied_vol, in_the_money FROM flat
