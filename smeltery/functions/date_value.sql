cast(CASE
    WHEN regexp_matches($text, '0000') THEN NULL
    WHEN regexp_full_match(trim($text, ' '), '\d{4}-\d\d-\d\d') THEN try_strptime(trim($text, ' '), '%Y-%m-%d')
    WHEN regexp_full_match(trim($text, ' '), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
        THEN try_strptime(trim($text, ' '), '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_full_match(trim($text, ' '), '\d\d?/\d\d?/\d{4}') THEN try_strptime(trim($text, ' '), '%m/%d/%Y')
    WHEN regexp_full_match(trim($text, ' '), '\d\d-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim($text, ' '), '%d-%b-%Y')
END AS DATE)
