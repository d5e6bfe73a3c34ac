"""The warehouse's jobs, layer by layer.

A job takes a session and the landing folder and returns a DataFrame. Jobs that store tables
also take `warehouse_dir`; without it they use a new warehouse in the shared scratch folder.
"""
