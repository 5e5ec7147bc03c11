"""Tests for funnelrank."""
