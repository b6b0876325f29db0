"""Outbound transport: shipping cost per document, the tariff used for estimates, and validation of both."""
