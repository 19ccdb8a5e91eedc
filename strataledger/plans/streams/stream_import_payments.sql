SELECT * FROM import_payments
