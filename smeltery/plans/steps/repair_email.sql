SELECT trans_id, email, @repaired_address(email) AS repaired_email FROM raw_transactions
