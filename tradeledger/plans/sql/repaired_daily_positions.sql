SELECT * FROM repaired_daily_positions
