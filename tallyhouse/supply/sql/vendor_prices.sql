-- uses: dated_vendor_prices
SELECT * EXCLUDE (run_day, is_backfill) FROM dated_vendor_prices WHERE NOT is_backfill
