"""Predictive models built on event history. Each model is trained only on events before its cutoff."""
