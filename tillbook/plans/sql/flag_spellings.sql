SELECT flag, spelling, coalesce(spelling IN ('True', 'true', '1'), false) AS reads_as,
    count(*) AS row_count
FROM archive_transactions UNPIVOT INCLUDE NULLS (spelling FOR flag IN (COLUMNS('^(is|has)_')))
GROUP BY ALL
