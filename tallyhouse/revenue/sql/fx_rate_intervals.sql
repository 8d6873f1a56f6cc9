-- uses: sheet_entries
SELECT dates[1] AS rate_date, lead(dates[1]) OVER (ORDER BY dates[1]) AS valid_until,
       numbers[2] AS eur_to_usd, numbers[3] AS chf_to_usd
FROM sheet_entries
WHERE sheet = 'fx_rates'
