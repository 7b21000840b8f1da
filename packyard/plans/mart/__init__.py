"""The purchasing mart: two tables, five views, two contract reports and the jobs that load it."""
