"""Schema definitions, readers and sinks."""
