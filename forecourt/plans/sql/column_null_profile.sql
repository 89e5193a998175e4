-- Per staging column: rows, NULLs, blank and padded text (Unicode white space).
SELECT 'Branch_ID' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Branch_ID IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_full_match(Branch_ID, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(*) FILTER (WHERE NOT regexp_full_match(Branch_ID, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND (regexp_matches(Branch_ID, '^[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(Branch_ID, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$'))) AS n_padded
FROM car_sales_staging
UNION ALL
SELECT 'Dealer_ID' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Dealer_ID IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_full_match(Dealer_ID, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(*) FILTER (WHERE NOT regexp_full_match(Dealer_ID, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND (regexp_matches(Dealer_ID, '^[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(Dealer_ID, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$'))) AS n_padded
FROM car_sales_staging
UNION ALL
SELECT 'Model_ID' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Model_ID IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_full_match(Model_ID, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(*) FILTER (WHERE NOT regexp_full_match(Model_ID, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND (regexp_matches(Model_ID, '^[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(Model_ID, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$'))) AS n_padded
FROM car_sales_staging
UNION ALL
SELECT 'Revenue' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Revenue IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_blank,
       CAST(0 AS BIGINT) AS n_padded
FROM car_sales_staging
UNION ALL
SELECT 'Units_Sold' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Units_Sold IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_blank,
       CAST(0 AS BIGINT) AS n_padded
FROM car_sales_staging
UNION ALL
SELECT 'Date_ID' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Date_ID IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_full_match(Date_ID, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(*) FILTER (WHERE NOT regexp_full_match(Date_ID, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND (regexp_matches(Date_ID, '^[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(Date_ID, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$'))) AS n_padded
FROM car_sales_staging
UNION ALL
SELECT 'Day' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Day IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_blank,
       CAST(0 AS BIGINT) AS n_padded
FROM car_sales_staging
UNION ALL
SELECT 'Month' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Month IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_blank,
       CAST(0 AS BIGINT) AS n_padded
FROM car_sales_staging
UNION ALL
SELECT 'Year' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Year IS NULL) AS n_null,
       CAST(0 AS BIGINT) AS n_blank,
       CAST(0 AS BIGINT) AS n_padded
FROM car_sales_staging
UNION ALL
SELECT 'BranchName' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE BranchName IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_full_match(BranchName, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(*) FILTER (WHERE NOT regexp_full_match(BranchName, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND (regexp_matches(BranchName, '^[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(BranchName, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$'))) AS n_padded
FROM car_sales_staging
UNION ALL
SELECT 'DealerName' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE DealerName IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_full_match(DealerName, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(*) FILTER (WHERE NOT regexp_full_match(DealerName, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND (regexp_matches(DealerName, '^[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(DealerName, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$'))) AS n_padded
FROM car_sales_staging
UNION ALL
SELECT 'Product_Name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE Product_Name IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_full_match(Product_Name, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS n_blank,
       count(*) FILTER (WHERE NOT regexp_full_match(Product_Name, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND (regexp_matches(Product_Name, '^[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(Product_Name, '[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$'))) AS n_padded
FROM car_sales_staging
