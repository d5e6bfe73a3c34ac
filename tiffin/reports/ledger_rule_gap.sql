-- uses: courier_pay
SELECT courier_id, settlement_year, settlement_month,
    coded.courier_reward_sum AS coded_reward, specified.courier_reward_sum AS specified_reward,
    (specified_reward - coded_reward)::DECIMAL(14, 2) AS gap,
    coded.share <> specified.share AS tier_differs
FROM courier_pay AS coded
    JOIN courier_pay AS specified USING (courier_id, settlement_year, settlement_month)
WHERE coded.scale = 'monthly' AND specified.scale = 'per_delivery' AND gap <> 0
