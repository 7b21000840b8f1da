"""Warehouse and sales reports: stock levels, valuation and allocation."""
