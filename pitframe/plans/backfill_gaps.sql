-- Delisted members with no landed bars and no backfill mark: earliest add, latest removal.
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
  GROUP BY ticker)
SELECT ticker, start, "end" FROM gaps
