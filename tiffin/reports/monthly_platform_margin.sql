-- uses: settlement_report, courier_ledger
WITH restaurants AS (
    SELECT year(settlement_date)::INT AS settlement_year, month(settlement_date)::INT AS settlement_month,
        sum(orders_total_sum) AS sales, sum(order_processing_fee) AS fees,
        sum(restaurant_reward_sum) AS rewards
    FROM settlement_report GROUP BY ALL
), couriers AS (
    SELECT settlement_year, settlement_month, sum(courier_order_sum) AS costs, sum(courier_reward_sum) AS pay
    FROM courier_ledger GROUP BY ALL
)
SELECT settlement_year, settlement_month,
    coalesce(sales, 0)::DECIMAL(24, 2) AS sales_sum,
    coalesce(fees, 0)::DECIMAL(24, 2) AS fee_sum,
    coalesce(rewards, 0)::DECIMAL(24, 2) AS restaurant_payout,
    coalesce(costs, 0)::DECIMAL(24, 2) AS delivery_cost,
    coalesce(pay, 0)::DECIMAL(24, 2) AS courier_payout,
    (fee_sum - delivery_cost)::DECIMAL(24, 2) AS margin
FROM restaurants FULL JOIN couriers USING (settlement_year, settlement_month)
