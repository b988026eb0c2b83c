"""Reusable DataFrame operators the revenue jobs are composed of."""
