-- Monthly returns of the index members of the time and of those that are still members on 2026-12-31.
WITH bars AS (
WITH norm AS (
  SELECT CAST(timezone('America/New_York', ts) AS DATE) AS date, symbol,
         CASE WHEN (CAST("Open" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Open" END AS open,
         CASE WHEN (CAST("High" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "High" END AS high,
         CASE WHEN (CAST("Low" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Low" END AS low,
         "Close" AS close,
         CASE WHEN (CAST("Volume" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Volume" END AS volume, landed_at, source_file
  FROM price_bars WHERE "Close" IS NOT NULL AND NOT (CAST("Close" AS VARCHAR) LIKE '%nan')),
stored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date
                                              ORDER BY landed_at, source_file, close ASC NULLS LAST,
                                                       open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) AS rn
                 FROM norm) WHERE rn = 1)
SELECT symbol, date, open, high, low, close, volume, CAST(year(date) AS INTEGER) AS year FROM stored
), parsed AS (
  SELECT trim(ticker) AS ticker,
         CASE WHEN regexp_matches(trim(start_date), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(trim(start_date) AS DATE) END AS added,
         CASE WHEN regexp_matches(trim(end_date), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(trim(end_date) AS DATE) END AS removed
  FROM membership_rows WHERE trim(ticker) <> ''),
months AS (SELECT CAST(m AS DATE) AS month, CAST(m AS DATE) - 1 AS eve
           FROM generate_series(TIMESTAMP '1900-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS t(m)),
members AS (SELECT DISTINCT month, ticker FROM months JOIN parsed ON added <= eve AND (removed IS NULL OR eve < removed)),
today AS (SELECT DISTINCT ticker FROM parsed WHERE added <= DATE '2026-12-31' AND (removed IS NULL OR removed > DATE '2026-12-31')),
closes AS (SELECT symbol AS ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) AS close
           FROM bars WHERE date <= DATE '2026-12-31' GROUP BY 1, 2),
returns AS (SELECT c.ticker, c.month, c.close / e.close - 1 AS gain
            FROM closes c JOIN closes e ON e.ticker = c.ticker AND e.month = CAST(c.month - INTERVAL 1 MONTH AS DATE) AND e.close <> 0)
SELECT m.month, count(*) AS members, count(gain) AS priced, count(gain) FILTER (t.ticker IS NOT NULL) AS survivors,
       avg(gain) AS member_return, avg(gain) FILTER (t.ticker IS NOT NULL) AS survivor_return
FROM members m LEFT JOIN returns r ON r.ticker = m.ticker AND r.month = m.month LEFT JOIN today t ON t.ticker = m.ticker GROUP BY m.month
