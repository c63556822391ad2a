"""Toxicity scores from a weighted finite-state grammar of abusive clauses and a lexicon learned from labels."""
