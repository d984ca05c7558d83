"""Readers: landed tables, API responses, worker files, vote lines and message logs."""
