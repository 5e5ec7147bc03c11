"""Jobs that learn from purchase outcomes instead of relying on heuristic weights."""
