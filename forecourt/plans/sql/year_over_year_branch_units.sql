-- Units per branch and year beside the year before, with growth.
WITH y AS (
  SELECT Branch_ID, Year, CAST(sum(Units_Sold) AS BIGINT) AS units
  FROM car_sales_staging
  WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL AND Units_Sold IS NOT NULL
  GROUP BY Branch_ID, Year
)
SELECT a.Branch_ID, a.Year, a.units, p.units AS prev_units,
       CASE WHEN p.units IS NULL OR p.units = 0 THEN NULL
            ELSE CAST(a.units - p.units AS DOUBLE) / CAST(p.units AS DOUBLE) END AS growth
FROM y a LEFT JOIN y p ON p.Branch_ID = a.Branch_ID AND p.Year = a.Year - 1
