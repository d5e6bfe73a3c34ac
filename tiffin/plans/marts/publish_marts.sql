-- uses: settlement_report, courier_ledger
SELECT 'dm_settlement_report' AS table_name, restaurant_id AS party_id, restaurant_name AS party_name,
    settlement_date AS period_start, orders_count, orders_total_sum, order_processing_fee,
    restaurant_reward_sum AS reward_sum, orders_bonus_payment_sum, orders_bonus_granted_sum
FROM settlement_report
UNION ALL BY NAME
SELECT 'dm_courier_ledger' AS table_name, courier_id AS party_id, courier_name AS party_name,
    make_date(settlement_year, settlement_month, 1) AS period_start, orders_count, orders_total_sum,
    order_processing_fee, courier_reward_sum AS reward_sum, rate_avg, courier_order_sum, courier_tips_sum
FROM courier_ledger
