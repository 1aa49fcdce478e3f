-- uses: ranked_sales
SELECT currency, outcome, count(*) AS n_rows, sum(@cents(amount)) AS total_amount
FROM (
    SELECT currency, amount, if(id_origin = 'absent', 'null_id', 'duplicate') AS outcome
    FROM ranked_copies
    WHERE id_origin = 'absent' OR copy_no > 1
    UNION ALL
    SELECT currency, amount, if(sale_no > 1, 'same_order', 'in_fact') FROM ranked_sales
)
GROUP BY ALL
