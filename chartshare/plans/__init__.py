"""Table maintenance and refresh plans: versioned store, merges, incremental loads, migrations."""
