regexp_replace(regexp_replace(lower(trim($text, ' ')), '@+', '@', 'g'), '[.]+', '.', 'g')
