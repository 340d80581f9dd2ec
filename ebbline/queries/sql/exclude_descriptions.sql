SELECT * FROM invoice_lines WHERE (description IN ('Manual', 'Discount', 'This is a test product.')) IS NOT TRUE
