"""Train, save, apply and explain the conversion and cart completion models."""
