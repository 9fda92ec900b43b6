SELECT * FROM (VALUES
    ('is_missing_customer_id', 'Missing Customer ID', 'The line names no customer.'),
    ('is_missing_description', 'Missing Description', 'The line has no product text.'),
    ('is_cancelled_invoice', 'Cancelled Invoice', 'The line belongs to a credit invoice.'),
    ('is_negative_quantity', 'Negative Quantity', 'Units came back or were written off.'),
    ('is_zero_quantity', 'Zero Quantity', 'The line moves no units.'),
    ('is_zero_or_negative_unit_price', 'Zero or Negative Unit Price',
        'The line has no readable price above zero.'),
    ('is_invalid_invoice_date', 'Invalid Invoice Date', 'The line has no readable date.'),
    ('is_duplicate_row', 'Duplicate Row', 'Another line agrees in all eight fields.')
) AS types(flag, issue_type, issue_description)
