-- Onboarded, not yet extended symbols with bars: first bar date and whether it reaches 1995-01-03.
WITH norm AS (
  SELECT CAST(timezone('America/New_York', ts) AS DATE) AS date, symbol,
         CASE WHEN (CAST("Open" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Open" END AS open,
         CASE WHEN (CAST("High" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "High" END AS high,
         CASE WHEN (CAST("Low" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Low" END AS low,
         "Close" AS close,
         CASE WHEN (CAST("Volume" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Volume" END AS volume
  FROM price_bars WHERE "Close" IS NOT NULL AND NOT (CAST("Close" AS VARCHAR) LIKE '%nan')),
depth AS (
  SELECT symbol, min(date) AS first_date,
         CASE WHEN min(date) <= DATE '1995-01-03' THEN 'already_deep' ELSE 'needs_fetch' END AS status
  FROM norm
  WHERE symbol IN (SELECT symbol FROM ledger_entries WHERE ledger = 'onboarded')
    AND symbol NOT IN (SELECT symbol FROM ledger_entries WHERE ledger IN ('extend_done', 'extend_failed'))
  GROUP BY symbol)
SELECT symbol, first_date, status FROM depth
