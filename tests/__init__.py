"""Tests for the ordersentry library."""
