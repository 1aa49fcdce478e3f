CASE
    WHEN regexp_full_match(trim($text, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN round(try_cast(trim($text, ' ') AS DECIMAL(38, 16)))
END
