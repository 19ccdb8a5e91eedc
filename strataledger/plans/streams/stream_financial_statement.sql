SELECT * FROM financial_statement
