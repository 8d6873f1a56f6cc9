-- uses: live, organizations
SELECT partner_id, organization_id, organization_name
FROM (SELECT id AS partner_id, CASE WHEN is_company OR parent_id IS NULL THEN id ELSE parent_id END AS organization_id
      FROM live WHERE model = 'partner')
LEFT JOIN organizations USING (organization_id)
