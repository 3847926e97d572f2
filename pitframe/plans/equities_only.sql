-- Onboarded symbols with whether they are registry funds and their registry priority.
SELECT o.symbol, r.priority IS NOT NULL AS is_fund, CAST(r.priority AS INTEGER) AS fund_priority
FROM (SELECT DISTINCT symbol FROM ledger_entries WHERE ledger = 'onboarded') o
LEFT JOIN fund_registry r ON r.symbol = o.symbol
