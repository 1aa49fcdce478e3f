try_cast(cast($text AS VARCHAR) AS DECIMAL(38, 2))
