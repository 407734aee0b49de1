WITH past AS ${past_gifts},
shares AS (
    SELECT
        donor_id,
        span,
        sum(payment_amount) + 1e-6 AS dollars,
        count(*) + 1e-6 AS gift_count,
        sum(payment_amount * daf_payment) / dollars AS pct_amount_daf,
        sum(daf_payment) / gift_count AS pct_count_daf,
        sum(green_payment_amount) / dollars AS pct_amount_green,
        count(*) FILTER (is_green_payment) / gift_count AS pct_count_green,
        sum(gift_card_purchase) / gift_count AS pct_gifts_gift_card,
        sum(payment_amount * gift_card_purchase) / dollars AS pct_amount_gift_card,
        sum(payment_amount * payment_on_big_event) / dollars AS pct_amount_big_event,
        sum(payment_on_big_event) / gift_count AS pct_count_big_event,
        avg(optional_donation_rate) AS avg_optional_donation_rate,
        sum(donation_is_anonymous) / gift_count AS pct_gifts_anonymous,
        sum(payment_amount * is_classroom_essentials_list) / dollars AS pct_amount_classroom_essentials
    FROM (SELECT *, 'lifetime' AS span FROM past UNION ALL SELECT *, '12m' FROM past WHERE in_12m)
    GROUP BY donor_id, span
)
SELECT
    ever.donor_id,
    ever.pct_amount_daf AS pct_amount_daf_lifetime,
    ever.pct_count_daf AS pct_count_daf_lifetime,
    lately.pct_amount_daf AS pct_amount_daf_12m,
    lately.pct_count_daf AS pct_count_daf_12m,
    ever.pct_amount_green AS pct_amount_green_lifetime,
    lately.pct_amount_green AS pct_amount_green_12m,
    ever.pct_count_green AS pct_count_green_lifetime,
    lately.pct_count_green AS pct_count_green_12m,
    ever.pct_gifts_gift_card AS pct_gifts_gift_card_lifetime,
    ever.pct_amount_gift_card AS pct_amount_gift_card_lifetime,
    lately.pct_gifts_gift_card AS pct_gifts_gift_card_12m,
    lately.pct_amount_gift_card AS pct_amount_gift_card_12m,
    ever.pct_amount_big_event AS pct_amount_big_event_lifetime,
    ever.pct_count_big_event AS pct_count_big_event_lifetime,
    lately.pct_amount_big_event AS pct_amount_big_event_12m,
    lately.pct_count_big_event AS pct_count_big_event_12m,
    ever.avg_optional_donation_rate AS avg_optional_donation_rate_lifetime,
    lately.avg_optional_donation_rate AS avg_optional_donation_rate_12m,
    ever.pct_gifts_anonymous AS pct_gifts_anonymous_lifetime,
    lately.pct_gifts_anonymous AS pct_gifts_anonymous_12m,
    ever.pct_amount_classroom_essentials AS pct_amount_classroom_essentials_lifetime,
    lately.pct_amount_classroom_essentials AS pct_amount_classroom_essentials_12m
FROM shares ever
LEFT JOIN shares lately ON lately.donor_id = ever.donor_id AND lately.span = '12m'
WHERE ever.span = 'lifetime'
