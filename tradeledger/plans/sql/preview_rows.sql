SELECT * FROM daily_positions
ORDER BY accountId NULLS FIRST, symbol NULLS FIRST, date NULLS FIRST
LIMIT 3
