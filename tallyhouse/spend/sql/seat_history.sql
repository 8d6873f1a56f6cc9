-- uses: member_snapshots
WITH grid AS (
    SELECT email, export_date
    FROM (SELECT email, min(export_date) AS first_date FROM member_snapshots GROUP BY ALL)
    JOIN (SELECT DISTINCT export_date FROM member_snapshots) ON export_date >= first_date
), states AS (
    SELECT email, export_date, role, status, tier, source_email IS NOT NULL AS is_present,
           last_value(display_name IGNORE NULLS) OVER (PARTITION BY email ORDER BY export_date) AS known_name,
           row_number() OVER (PARTITION BY email ORDER BY export_date)
               - row_number() OVER (PARTITION BY email, is_present, role, status, tier ORDER BY export_date) AS island
    FROM grid LEFT JOIN member_snapshots USING (email, export_date)
), versions AS (
    SELECT email, is_present, role, if(is_present, status, 'removed') AS seat_status, tier,
           min(export_date) AS valid_from,
           max(export_date) AS last_observed, arg_max(known_name, export_date) AS display_name
    FROM states GROUP BY email, is_present, role, status, tier, island
)
SELECT email, (row_number() OVER in_order)::INTEGER AS version_no,
       sha256(email || '|' || version_no || '|' || valid_from) AS version_id,
       valid_from, lead(valid_from) OVER in_order - 1 AS valid_to, last_observed, display_name, role,
       seat_status AS status, tier, CASE WHEN NOT is_present THEN 'removed'
            WHEN version_no = 1 THEN 'added'
            WHEN tier IS DISTINCT FROM lag(tier) OVER in_order THEN 'seat_tier_changed'
            WHEN seat_status IS DISTINCT FROM lag(seat_status) OVER in_order THEN 'status_changed'
            WHEN role IS DISTINCT FROM lag(role) OVER in_order THEN 'role_changed'
            ELSE 'unchanged' END AS change_type,
       CASE seat_status || ' ' || tier WHEN 'active premium' THEN 125 WHEN 'active standard' THEN 25 ELSE 0 END
           ::DECIMAL(18, 2) AS price_chf
FROM versions
WINDOW in_order AS (PARTITION BY email ORDER BY valid_from)
