SELECT * FROM consolidated_closes
