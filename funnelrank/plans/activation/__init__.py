"""Activation jobs for lead eligibility, audience routing and identity resolution."""
