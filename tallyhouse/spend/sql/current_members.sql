-- uses: member_snapshots
SELECT email, export_date, min(export_date) OVER (PARTITION BY email) AS first_export_date, display_name, role, status,
       tier, is_active
FROM member_snapshots
QUALIFY export_date = max(export_date) OVER ()
