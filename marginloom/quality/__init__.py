"""Data quality monitors that identify and diagnose unreliable recomputed costs."""
