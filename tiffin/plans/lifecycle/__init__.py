"""Warehouse-wide jobs: extraction, the regular load cycle, maintenance and a recovery drill."""
