-- uses: ranked_copies
SELECT * EXCLUDE (sale_id, id_origin, delivery, copy_no)
FROM ranked_copies
WHERE copy_no = 1 AND id_origin <> 'absent'
