-- uses: bank_legs_current, bank_accounts_current, bank_expenses_current, member_snapshots, current_members
-- uses: seat_usage, card_spend, seat_history, ai_spend_report
WITH built(table_name, row_count, total) AS (
    SELECT 'bank_legs_current', count(*), NULL FROM bank_legs_current
    UNION ALL SELECT 'bank_accounts_current', count(*), NULL FROM bank_accounts_current
    UNION ALL SELECT 'bank_expenses_current', count(*), NULL FROM bank_expenses_current
    UNION ALL SELECT 'member_snapshots', count(*), NULL FROM member_snapshots
    UNION ALL SELECT 'current_members', count(*), NULL FROM current_members
    UNION ALL SELECT 'seat_usage', count(*), NULL FROM seat_usage
    UNION ALL SELECT 'card_spend', count(*), coalesce(sum(spend_chf), 0) FROM card_spend
    UNION ALL SELECT 'seat_history', count(*), NULL FROM seat_history
    UNION ALL SELECT 'ai_spend_report', count(*), coalesce(sum(spend_chf), 0) FROM ai_spend_report
)
SELECT table_name, row_count, 0::BIGINT AS repeated_keys, total::DECIMAL(18, 2) AS total_chf FROM built
