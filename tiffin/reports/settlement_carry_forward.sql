-- Walks through each restaurant's days one by one.
-- uses: restaurant_days
WITH RECURSIVE days AS MATERIALIZED (
    SELECT restaurant_id, settlement_date, restaurant_reward_sum AS reward,
        row_number() OVER (PARTITION BY restaurant_id ORDER BY settlement_date) AS step
    FROM restaurant_days
), debts AS (
    SELECT restaurant_id, step, 0::DECIMAL(24, 2) AS debt_before FROM days WHERE step = 1
    UNION ALL
    SELECT restaurant_id, step + 1, greatest(debt_before - reward, 0)
    FROM debts JOIN days USING (restaurant_id, step)
)
SELECT restaurant_id, settlement_date, reward, debt_before,
    greatest(reward - debt_before, 0)::DECIMAL(24, 2) AS payout,
    greatest(debt_before - reward, 0)::DECIMAL(24, 2) AS debt_after
FROM days JOIN debts USING (restaurant_id, step)
