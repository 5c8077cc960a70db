SELECT DISTINCT CAST(time AS INTEGER) AS time,
       CAST((time // 10000) * 3600 + ((time % 10000) // 100) * 60 + time % 100 AS INTEGER) AS seconds
FROM trade_ticks WHERE time IS NOT NULL
