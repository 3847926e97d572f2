-- Backfill outcome per gap ticker: landed bars inside its span, completed when any is stored.
WITH spans AS (
  SELECT trim(ticker) AS ticker, 'SP500' AS index,
         CASE WHEN regexp_matches(trim(start_date), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(trim(start_date) AS DATE) END AS date_added,
         CASE WHEN regexp_matches(trim(end_date), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(trim(end_date) AS DATE) END AS date_removed
  FROM membership_rows),
valid_spans AS (SELECT * FROM spans WHERE ticker IS NOT NULL AND ticker <> '' AND date_added IS NOT NULL),
gaps AS (
  SELECT ticker, min(date_added) AS start, max(date_removed) AS "end"
  FROM valid_spans WHERE date_removed IS NOT NULL
    AND ticker NOT IN (SELECT symbol FROM ledger_entries WHERE ledger IN ('backfill_done', 'backfill_failed'))
    AND ticker NOT IN (SELECT symbol FROM price_bars)
  GROUP BY ticker),
norm AS (
  SELECT CAST(timezone('America/New_York', ts) AS DATE) AS date, symbol,
         CASE WHEN (CAST("Open" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Open" END AS open,
         CASE WHEN (CAST("High" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "High" END AS high,
         CASE WHEN (CAST("Low" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Low" END AS low,
         "Close" AS close,
         CASE WHEN (CAST("Volume" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Volume" END AS volume
  FROM price_bars WHERE "Close" IS NOT NULL AND NOT (CAST("Close" AS VARCHAR) LIKE '%nan')),
fetched AS (
  SELECT g.ticker, count(DISTINCT n.date) AS n
  FROM gaps g JOIN norm n ON n.symbol = g.ticker AND n.date BETWEEN g.start AND g."end"
  GROUP BY g.ticker)
SELECT g.ticker, CAST(coalesce(f.n, 0) AS BIGINT) AS rows_written,
       CASE WHEN coalesce(f.n, 0) > 0 THEN 'completed' ELSE 'failed' END AS outcome
FROM gaps g LEFT JOIN fetched f ON f.ticker = g.ticker
