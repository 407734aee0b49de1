WITH givers AS (
    SELECT
        donor_id,
        max(is_teacher) AS is_teacher,
        max(is_teacher_referred) AS is_teacher_referred,
        max(subscribed_to_marketing_emails) AS is_marketing_subscribed,
        max(major_gift_donor) AS is_major_gift_donor,
        (max(account_credit_balance) > 0)::INT AS ever_used_account_credit,
        arg_min(account_credit_balance, age_rank) AS current_account_credit_balance
    FROM ${past_gifts}
    GROUP BY donor_id
)
SELECT
    donor_id,
    (g.donor_id IS NOT NULL)::INT AS has_project_history,
    (m.donor_id IS NOT NULL)::INT AS has_monthly_history,
    1 - has_project_history AS is_monthly_only_donor,
    1 - has_monthly_history AS is_project_only_donor,
    has_project_history * has_monthly_history AS is_hybrid_donor,
    g.* EXCLUDE (donor_id)
FROM givers g
FULL JOIN (SELECT DISTINCT donor_id FROM ${member_charges} WHERE joined < DATE '2023-11-26') m USING (donor_id)
