-- uses: issue_types
WITH flagged AS (
    SELECT raw_row_id, issue_type, count(*) AS entries
    FROM (UNPIVOT archive_transactions ON COLUMNS('^is_') INTO NAME flag VALUE spelling)
    JOIN issue_types USING (flag)
    WHERE spelling IN ('True', 'true', '1') GROUP BY 1, 2
), logged AS (
    SELECT raw_row_id, issue_type, count(*) AS entries FROM archive_issues GROUP BY 1, 2
)
SELECT raw_row_id, issue_type,
    coalesce(flagged.entries, 0) AS flagged_rows, coalesce(logged.entries, 0) AS logged_rows
FROM flagged FULL JOIN logged USING (raw_row_id, issue_type)
WHERE raw_row_id IS NOT NULL AND issue_type IS NOT NULL AND flagged_rows != logged_rows
