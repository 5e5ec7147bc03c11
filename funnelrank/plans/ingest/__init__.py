"""Jobs that ingest raw exports and scored lead files into tables."""
