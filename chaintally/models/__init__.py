"""Models trained on ledger data. Each can be saved with a job's output and reloaded for scoring."""
