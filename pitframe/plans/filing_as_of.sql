-- Latest report filing on or before each quote collection date.
WITH quotes AS (
  SELECT symbol, collected_at, CAST(timezone('UTC', collected_at) AS DATE) AS collected_on, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS payload
  FROM quote_payloads),
ciks AS (
  SELECT upper(ticker) AS ticker_key, arg_max(cik_str, entry) AS cik
  FROM ticker_map WHERE ticker IS NOT NULL AND cik_str IS NOT NULL GROUP BY upper(ticker)),
docs AS (
  SELECT cik, CAST(json_extract(payload, '$.filings.recent.form') AS VARCHAR[]) AS f,
         CAST(json_extract(payload, '$.filings.recent.filingDate') AS VARCHAR[]) AS d
  FROM filing_payloads WHERE json_valid(payload)),
pairs AS (
  SELECT cik, f[i] AS form, d[i] AS ds
  FROM (SELECT cik, f, d, unnest(range(1, least(len(f), len(d)) + 1)) AS i FROM docs WHERE f IS NOT NULL AND d IS NOT NULL)),
filings AS (
  SELECT DISTINCT cik, form, CASE WHEN regexp_matches(ds, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(ds AS DATE) END AS filing_date
  FROM pairs WHERE form IN ('10-K', '10-Q')
    AND (CASE WHEN regexp_matches(ds, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(ds AS DATE) END) IS NOT NULL),
probes AS (SELECT DISTINCT symbol, collected_on FROM quotes),
as_of_filing AS (
  SELECT p.symbol, p.collected_on, c.cik,
         (SELECT max(fl.filing_date) FROM filings fl WHERE fl.cik = c.cik AND fl.filing_date <= p.collected_on) AS filing_date
  FROM probes p LEFT JOIN ciks c ON c.ticker_key = upper(p.symbol))
SELECT symbol, collected_on, cik, filing_date FROM as_of_filing
