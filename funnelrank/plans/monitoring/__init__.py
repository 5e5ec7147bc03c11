"""Jobs that monitor inputs, audiences and uploads."""
