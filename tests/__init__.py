"""Tests for fleetwright."""
