"""Readers for ERP tables and landed accounting files."""
