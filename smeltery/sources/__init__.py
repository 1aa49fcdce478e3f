"""Client feed definitions and readers for each source format."""
