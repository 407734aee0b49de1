SELECT
    donor_id,
    (count(*) FILTER (ahead BETWEEN 0 AND 89 AND account_credit_amount > 0) > 0)::DOUBLE
        AS label_will_use_account_credit_next_90d,
    coalesce(max(optional_donation_rate) FILTER (is_next), 0) AS label_optional_donation_rate_on_next_gift,
    bool_or(in_year AND gift_card_purchase = 1)::DOUBLE AS label_will_make_gift_card_purchase_next_12m
FROM ${dated_gifts}
GROUP BY donor_id
