-- The quoted strike whose call and put cost most nearly the same, per symbol, day and expiry.
WITH contracts AS (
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
  FROM sides),
stored_opts AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY symbol, snapshot_date, expiry, strike, option_type
      ORDER BY landed_at, last_price ASC NULLS LAST, bid ASC NULLS LAST, ask ASC NULLS LAST, volume ASC NULLS LAST,
               open_interest ASC NULLS LAST, implied_vol ASC NULLS LAST, in_the_money ASC NULLS LAST) AS rn
    FROM flat) WHERE rn = 1)
SELECT symbol, snapshot_date, expiry, strike, option_type, last_price, bid, ask, volume, open_interest, implied_vol, in_the_money FROM stored_opts
), pairs AS (
  SELECT c.symbol, c.snapshot_date, c.expiry, c.strike, (c.implied_vol + p.implied_vol) / 2 AS vol,
         row_number() OVER (PARTITION BY c.symbol, c.snapshot_date, c.expiry ORDER BY abs(c.last_price - p.last_price), c.strike) AS nth
  FROM contracts c JOIN contracts p USING (symbol, snapshot_date, expiry, strike)
  WHERE c.option_type = 'call' AND p.option_type = 'put' AND c.last_price IS NOT NULL AND p.last_price IS NOT NULL
    AND c.implied_vol IS NOT NULL AND p.implied_vol IS NOT NULL)
SELECT symbol, snapshot_date, expiry, strike AS atm_strike, vol AS atm_implied_vol,
       CAST(date_diff('day', snapshot_date, expiry) AS INTEGER) AS days_to_expiry FROM pairs WHERE nth = 1
