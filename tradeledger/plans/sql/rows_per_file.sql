SELECT file_name, count(*) AS n_rows FROM merged GROUP BY file_name
