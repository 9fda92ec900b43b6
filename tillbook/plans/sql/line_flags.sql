-- uses: cleaned_lines, issue_types
SELECT *
FROM (UNPIVOT cleaned_lines ON COLUMNS('^is_') INTO NAME flag VALUE raised)
JOIN issue_types USING (flag)
