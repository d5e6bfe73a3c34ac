-- uses: courier_ledger, earlier_courier_ledger
SELECT courier_id, settlement_year, settlement_month,
    CASE WHEN was.orders_count IS NULL THEN 'inserted'
        WHEN was <> now THEN 'updated'
        ELSE 'unchanged' END AS action,
    now.orders_count, now.order_processing_fee, now.courier_reward_sum,
    was.courier_reward_sum AS old_reward,
    (now.courier_reward_sum - coalesce(old_reward, 0))::DECIMAL(14, 2) AS adjustment
FROM courier_ledger AS now
    LEFT JOIN earlier_courier_ledger AS was USING (courier_id, settlement_year, settlement_month)
