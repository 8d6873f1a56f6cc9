-- uses: sheet_entries
SELECT texts[1] AS product_code, numbers[2] AS annual_spend_chf, numbers[3] AS complexity,
       CASE WHEN annual_spend_chf >= 66729.06 THEN if(complexity >= 7, 'Strategic Alliance', 'Leverage Opportunity')
            ELSE if(complexity >= 7, 'Bottleneck', 'Just Buy It') END AS quadrant
FROM sheet_entries
WHERE sheet = 'spend' AND annual_spend_chf IS NOT NULL AND complexity IS NOT NULL
