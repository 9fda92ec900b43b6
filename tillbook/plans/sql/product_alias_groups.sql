-- uses: completed_lines
WITH RECURSIVE namings AS (
    SELECT DISTINCT stock_code, description FROM completed_lines WHERE stock_code IS NOT NULL
), reached(stock_code, other_code) AS (
    SELECT stock_code, stock_code FROM namings
    UNION
    SELECT reached.stock_code, there.stock_code
    FROM reached
    JOIN namings AS here ON here.stock_code = reached.other_code
    JOIN namings AS there ON there.description = nullif(here.description, 'UNKNOWN_DESCRIPTION')
)
SELECT stock_code, min(other_code) AS group_code, count(*) AS group_size FROM reached GROUP BY 1
