"""Purchasing reports: supplier on-time performance, overdue orders, prices and committed spend."""
