"""Writing the order-line store, quarantine tables and the run log."""
