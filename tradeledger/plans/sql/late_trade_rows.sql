SELECT ticket, date, file_date, file_name
FROM (SELECT *, TRY_CAST(nullif(regexp_extract(file_name, 'trades_([0-9]{8})', 1), '') AS INTEGER) AS file_date
      FROM merged) m
WHERE file_date > date
