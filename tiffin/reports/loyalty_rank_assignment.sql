-- uses: closed_sales
WITH members AS (
    SELECT id AS member_id, order_user_id AS user_id, coalesce(sum(total_sum), 0)::DECIMAL(24, 2) AS spent
    FROM bonus_users LEFT JOIN closed_sales ON closed_sales.user_id = order_user_id
    GROUP BY id, order_user_id
)
SELECT members.*, id AS rank_id, name AS rank_name, bonus_percent
FROM members LEFT JOIN bonus_ranks ON min_payment_threshold <= spent
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY min_payment_threshold DESC, id DESC) = 1
