"""Transform raw events into the enriched event log, the user table and the three booking fact tables."""
