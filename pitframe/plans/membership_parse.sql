-- Typed membership spans: trimmed tickers, ISO start dates required, unparseable ends active.
WITH spans AS (
  SELECT trim(ticker) AS ticker, 'SP500' AS index,
         CASE WHEN regexp_matches(trim(start_date), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(trim(start_date) AS DATE) END AS date_added,
         CASE WHEN regexp_matches(trim(end_date), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(trim(end_date) AS DATE) END AS date_removed
  FROM membership_rows),
valid_spans AS (SELECT * FROM spans WHERE ticker IS NOT NULL AND ticker <> '' AND date_added IS NOT NULL)
SELECT ticker, index, date_added, date_removed FROM valid_spans
