-- uses: live, organizations
SELECT p.id AS contact_id, organization_id, organization_name, partner_name AS contact_name, email, p.is_active
FROM live p JOIN organizations ON organization_id = p.parent_id
WHERE model = 'partner' AND NOT p.is_company AND address_type = 'contact'
