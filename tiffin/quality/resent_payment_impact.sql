-- uses: closed_sales, repeated_bonus_events
SELECT restaurant_id, order_ts::DATE AS settlement_date, count(*) FILTER (resent) AS resent_lines,
    round(sum(earned), 2)::DECIMAL(14, 2) AS reward,
    round(sum(if(resent, 0, earned)), 2)::DECIMAL(14, 2) AS corrected_reward,
    (reward - corrected_reward)::DECIMAL(14, 2) AS overstated_by
FROM (
    SELECT *, 0.75 * total_sum::DECIMAL(24, 2) - bonus_payment AS earned,
        event_id IN (SELECT event_id FROM repeated_bonus_events) AS resent
    FROM closed_sales
)
GROUP BY restaurant_id, settlement_date
HAVING resent_lines > 0
