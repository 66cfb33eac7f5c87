"""Indicator jobs that compose operators across the bronze, silver and gold layers."""
