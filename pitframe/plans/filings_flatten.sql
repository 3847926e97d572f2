-- Distinct 10-K and 10-Q filings with valid dates per company.
WITH docs AS (
  SELECT cik, CAST(json_extract(payload, '$.filings.recent.form') AS VARCHAR[]) AS f,
         CAST(json_extract(payload, '$.filings.recent.filingDate') AS VARCHAR[]) AS d
  FROM filing_payloads WHERE json_valid(payload)),
pairs AS (
  SELECT cik, f[i] AS form, d[i] AS ds
  FROM (SELECT cik, f, d, unnest(range(1, least(len(f), len(d)) + 1)) AS i FROM docs WHERE f IS NOT NULL AND d IS NOT NULL)),
filings AS (
  SELECT DISTINCT cik, form, CASE WHEN regexp_matches(ds, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(ds AS DATE) END AS filing_date
  FROM pairs WHERE form IN ('10-K', '10-Q')
    AND (CASE WHEN regexp_matches(ds, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(ds AS DATE) END) IS NOT NULL)
SELECT cik, form, filing_date FROM filings
