-- Records landing more than fourteen days after their sale date.
WITH {parsed_lines}
SELECT file_name, line_no, Date_ID, TRY(make_date(Year, Month, Day)) AS sale_date, landed_at,
       CAST(date_diff('day', TRY(make_date(Year, Month, Day)), CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS late_days
FROM p
WHERE kind = 'record' AND date_diff('day', TRY(make_date(Year, Month, Day)), CAST(timezone('UTC', landed_at) AS DATE)) > 14
