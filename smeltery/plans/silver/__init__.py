"""Silver layer: both clients' feeds conformed, cleaned and deduplicated."""
