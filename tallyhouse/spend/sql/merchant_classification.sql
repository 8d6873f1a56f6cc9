-- uses: completed_legs, sheet_entries
WITH rules AS MATERIALIZED (
    SELECT * FROM sheet_entries WHERE sheet = 'merchant_rules' AND try(regexp_matches('', texts[2])) IS NOT NULL
), found AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT description FROM completed_legs),
           rules WHERE regexp_matches(lower(description), texts[2])
), labels AS (
    SELECT leg_key, texts[1] AS attribute, first(texts[3] ORDER BY file_no, line_no) AS label
    FROM completed_legs JOIN found USING (description)
    WHERE texts[4] IS NULL
       OR abs(CASE texts[4] WHEN 'payment' THEN round(total, 2) WHEN 'chf' THEN spend_chf END)::DOUBLE
              BETWEEN numbers[5] AND numbers[6]
    GROUP BY ALL
)
SELECT leg_key,
       max(label) FILTER (attribute = 'vendor') AS vendor,
       max(label) FILTER (attribute = 'category') AS category,
       max(label) FILTER (attribute = 'family') AS family,
       max(label) FILTER (attribute = 'spend_type') AS spend_type,
       max(label) FILTER (attribute = 'confidence') AS confidence,
       max(label) FILTER (attribute = 'evidence') AS evidence,
       max(label) FILTER (attribute = 'plan_kind') AS plan_kind
FROM completed_legs LEFT JOIN labels USING (leg_key)
GROUP BY leg_key
