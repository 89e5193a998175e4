-- Well-formed records of every landed CSV file, typed as the staging table.
WITH {parsed_lines}
SELECT file_name, line_no, Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year, BranchName, DealerName, Product_Name FROM p WHERE kind = 'record'
