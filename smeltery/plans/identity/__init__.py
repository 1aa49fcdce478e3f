"""Identity resolution: determine which customer ids belong to the same person."""
