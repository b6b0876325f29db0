"""Inventory costing: from stock movements to certified monthly costs and stock valuation."""
