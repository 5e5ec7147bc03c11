"""Jobs that score, rank and tier visitors."""
