"""Read-only reports on settlements, products, customers and operations.

A report that takes `warehouse_dir` reads that warehouse's published model. If it is omitted, the
model is derived from the landing zone within the same query.
"""
