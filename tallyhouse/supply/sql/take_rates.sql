-- uses: planning_sheet_clean
SELECT product_code, take_rate FROM planning_sheet_clean WHERE take_rate IS NOT NULL
