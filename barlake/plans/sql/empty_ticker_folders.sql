SELECT dir_name, created_at FROM landing_dirs
WHERE dir_name NOT IN (SELECT DISTINCT ticker FROM bronze WHERE ticker IS NOT NULL)
