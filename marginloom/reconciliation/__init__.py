"""Reconcile management reporting figures to the general ledger."""
