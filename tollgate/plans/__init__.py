"""Multi-step plans: loads, gated runs, history and analytics over the stored tables."""
