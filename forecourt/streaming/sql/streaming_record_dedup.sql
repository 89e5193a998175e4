-- Each distinct record once, from its first occurrence, with how often it was seen.
WITH {parsed_lines}
SELECT file_name, line_no, Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year, BranchName, DealerName, Product_Name, n_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year, BranchName, DealerName, Product_Name ORDER BY landed_at, file_name, line_no) AS rn,
         count(*) OVER (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year, BranchName, DealerName, Product_Name) AS n_seen
  FROM p WHERE kind = 'record'
) WHERE rn = 1
