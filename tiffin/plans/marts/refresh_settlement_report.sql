-- uses: settlement_report, earlier_settlement_report
SELECT restaurant_id, settlement_date,
    CASE WHEN was.orders_count IS NULL THEN 'inserted'
        WHEN now.orders_count IS NULL THEN 'deleted'
        WHEN was <> now THEN 'updated'
        ELSE 'unchanged' END AS action,
    was.orders_count AS old_orders, now.orders_count AS new_orders,
    was.restaurant_reward_sum AS old_reward, now.restaurant_reward_sum AS new_reward
FROM earlier_settlement_report AS was
    FULL JOIN settlement_report AS now USING (restaurant_id, settlement_date)
