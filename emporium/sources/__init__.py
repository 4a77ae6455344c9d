"""Readers for the shop tables and logs, and writers for snapshots and documents."""
