"""Reporting jobs, one module per business area. Each job takes (spark, base_dir, parameters...)
and returns a DataFrame; the DataFrame-level functions beside it take input frames instead."""
