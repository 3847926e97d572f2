-- Upper-case ticker to company id; the last listed entry wins.
WITH ciks AS (
  SELECT upper(ticker) AS ticker_key, arg_max(cik_str, entry) AS cik
  FROM ticker_map WHERE ticker IS NOT NULL AND cik_str IS NOT NULL GROUP BY upper(ticker))
SELECT ticker_key, cik, lpad(CAST(cik AS VARCHAR), 10, '0') AS cik10 FROM ciks
