"""Reporting jobs for dashboards and business reviews."""
