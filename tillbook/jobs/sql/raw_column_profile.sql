SELECT unnest(['invoiceno', 'stockcode', 'description', 'quantity', 'invoicedate', 'unitprice',
        'customerid', 'country']) AS column_name,
    unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS column_position,
    'string' AS data_type,
    count(*) AS row_count,
    count(*) - unnest([count(invoiceno), count(stockcode), count(description), count(quantity),
        count(invoicedate), count(unitprice), count(customerid), count(country)]) AS null_count
FROM invoice_lines
