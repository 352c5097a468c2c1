"""End-to-end jobs: the feature table, its schedules, and the reports built on the tables."""
