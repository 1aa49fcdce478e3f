"""Data quality reports on input issues and how cleaning and joins handled them."""
