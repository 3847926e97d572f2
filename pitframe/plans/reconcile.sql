-- Ghosts (onboarded without bars) and orphans (bars without onboarding).
WITH led AS (SELECT DISTINCT symbol FROM ledger_entries WHERE ledger = 'onboarded'),
data AS (SELECT DISTINCT symbol FROM price_bars)
SELECT symbol, 'ghost' AS status FROM led WHERE symbol NOT IN (SELECT symbol FROM data)
UNION ALL
SELECT symbol, 'orphan' AS status FROM data WHERE symbol NOT IN (SELECT symbol FROM led)
