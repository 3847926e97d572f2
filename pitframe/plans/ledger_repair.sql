-- Onboarding ledger without ghosts: earliest entry of each onboarded symbol that has bars.
SELECT symbol, min(entered_on) AS entered_on
FROM ledger_entries
WHERE ledger = 'onboarded' AND symbol IN (SELECT symbol FROM price_bars)
GROUP BY symbol
