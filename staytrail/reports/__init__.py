"""Audience, funnel, price and seasonality reports."""
