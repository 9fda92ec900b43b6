-- uses: cleaned_lines
SELECT line.source_file,
    count(*) AS line_count,
    count(*) FILTER (transaction_status = 'Data Issue') AS data_issue_rows,
    count(*) FILTER (line.received_at > invoice_date + INTERVAL 48 HOURS) AS late_rows,
    count(*) FILTER (line.src_pos != original.src_pos AND line.source_file = original.source_file)
        AS repeated_rows,
    count(*) FILTER (line.source_file != original.source_file) AS resent_rows
FROM cleaned_lines AS line JOIN invoice_lines AS original ON original.src_pos = line.first_src_pos
GROUP BY 1
