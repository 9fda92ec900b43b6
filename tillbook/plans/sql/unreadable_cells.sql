-- uses: cleaned_lines
WITH unread AS (
    SELECT src_pos, raw.source_file,
        unnest(['quantity', 'unit_price', 'invoice_date']) AS column_name,
        regexp_replace(
            unnest([
                if(clean.quantity IS NULL, raw.quantity, NULL),
                if(clean.unit_price IS NULL, raw.unitprice, NULL),
                if(clean.invoice_date IS NULL, raw.invoicedate, NULL)]),
            '^[\pZ\t-\r\x1c-\x1f\x{85}]+|[\pZ\t-\r\x1c-\x1f\x{85}]+$', '', 'g') AS cell
    FROM invoice_lines raw JOIN cleaned_lines clean USING (src_pos)
)
SELECT column_name,
    translate(regexp_replace(cell, '[A-Za-z]+', 'a', 'g'), '012345678', '999999999') AS shape,
    count(*) AS cell_count,
    min(src_pos) AS first_src_pos,
    first(source_file ORDER BY src_pos) AS first_source_file,
    first(cell ORDER BY src_pos) AS example
FROM unread WHERE cell != '' GROUP BY 1, 2
