-- uses: live
SELECT u.id AS user_id, u.partner_id, u.email, u.is_active, p.partner_name AS user_name
FROM live u LEFT JOIN live p ON p.model = 'partner' AND p.id = u.partner_id
WHERE u.model = 'user'
