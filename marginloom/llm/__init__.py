"""Operators that turn raw web text into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string, and invalid UTF-8 bytes are
replaced with U+FFFD. Scoring operators return their input with the result columns added, overwriting any of the same
name; duplicate rows are preserved and get identical results. Empty input produces an empty result with the usual
schema. Intermediate results are written to the shared checkpoint directory, so every job tolerates executor loss.
"""
