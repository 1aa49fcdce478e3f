-- uses: wanted_keys, offered_keys
SELECT * FROM wanted_keys ANTI JOIN offered_keys USING (lookup_name, key_value)
