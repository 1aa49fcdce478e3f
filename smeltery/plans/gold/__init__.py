"""Gold layer: a star schema with one sales fact table and two dimension tables."""
