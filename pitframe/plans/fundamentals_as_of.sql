-- Per symbol, the latest stored fundamentals known on 2026-06-30: reported and collected by then.
WITH quotes AS (
  SELECT symbol, collected_at, CAST(timezone('UTC', collected_at) AS DATE) AS collected_on, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS payload
  FROM quote_payloads),
fund AS (
  SELECT symbol, collected_on, CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.marketCap') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.marketCap') AS DOUBLE) END AS market_cap,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.enterpriseValue') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.enterpriseValue') AS DOUBLE) END AS enterprise_value,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.trailingPE') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.trailingPE') AS DOUBLE) END AS trailing_pe,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.forwardPE') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.forwardPE') AS DOUBLE) END AS forward_pe,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.priceToBook') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.priceToBook') AS DOUBLE) END AS price_to_book,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.trailingEps') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.trailingEps') AS DOUBLE) END AS trailing_eps,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.forwardEps') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.forwardEps') AS DOUBLE) END AS forward_eps,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.totalRevenue') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.totalRevenue') AS DOUBLE) END AS total_revenue,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.profitMargins') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.profitMargins') AS DOUBLE) END AS profit_margin, collected_at
  FROM quotes),
fund_kept AS (SELECT * FROM fund WHERE market_cap IS NOT NULL AND market_cap <> 0),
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
  FROM probes p LEFT JOIN ciks c ON c.ticker_key = upper(p.symbol)),
dated AS (
  SELECT f.symbol, coalesce(a.filing_date, f.collected_on) AS period_start_date, a.filing_date IS NOT NULL AS report_date_known,
         f.market_cap, f.enterprise_value, f.trailing_pe, f.forward_pe, f.price_to_book, f.trailing_eps, f.forward_eps, f.total_revenue, f.profit_margin, f.collected_at
  FROM fund_kept f LEFT JOIN as_of_filing a ON a.symbol = f.symbol AND a.collected_on = f.collected_on
  WHERE f.symbol NOT IN (SELECT symbol FROM fund_registry)),
stored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, period_start_date ORDER BY collected_at) AS rn
                 FROM dated) WHERE rn = 1),
known AS (
  SELECT * FROM stored
  WHERE period_start_date <= DATE '2026-06-30' AND CAST(timezone('UTC', collected_at) AS DATE) <= DATE '2026-06-30')
SELECT symbol, period_start_date AS report_date, report_date_known, market_cap, enterprise_value, trailing_pe, forward_pe,
       price_to_book, trailing_eps, forward_eps, total_revenue, profit_margin, collected_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY period_start_date DESC) AS rk FROM known) WHERE rk = 1
