"""Jobs composed from the operators: loads, mart refreshes and the daily run."""
