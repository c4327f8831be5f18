-- One row per day between the ledger's first and last posting dates; the fiscal year starts in April.
WITH span AS (
  SELECT min(strptime(posting_date_key::VARCHAR, '%Y%m%d')::DATE) AS lo,
         max(strptime(posting_date_key::VARCHAR, '%Y%m%d')::DATE) AS hi
  FROM gl_entries
), days AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM span
), fiscal AS (
  SELECT d, (year(d) + (month(d) >= 4)::INT)::INT AS fy, ((month(d) + 8) % 12 // 3 + 1)::INT AS fq FROM days
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month_num, monthname(d) AS month_name, weekofyear(d)::INT AS week_num,
       dayname(d) AS day_of_week, isodow(d) >= 6 AS is_weekend, fy AS fiscal_year, fq AS fiscal_quarter,
       strftime(d, '%Y-%m') AS year_month, 'FY' || fy || '-Q' || fq AS fiscal_period
FROM fiscal
