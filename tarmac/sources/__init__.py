"""Declared schemas and readers for the raw tables and the landed layers."""
