-- uses: cleaned_lines
SELECT src_pos, is_cancelled_invoice, is_negative_quantity, is_zero_quantity,
    is_missing_description, is_missing_customer_id, is_invalid_invoice_date,
    is_zero_or_negative_unit_price
FROM cleaned_lines
