nullif(trim($text, ' '), '')
