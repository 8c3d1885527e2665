"""Readers for the shop exports, and storage for tables, reports and models."""
