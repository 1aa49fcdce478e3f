-- uses: duplicate_counts
SELECT * EXCLUDE (duplicates_count) FROM duplicate_counts WHERE duplicates_count = 1
