"""End-to-end jobs: the complete table, the combined table and the run that
publishes both with the quality audit."""
