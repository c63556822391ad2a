"""Text quality filtering: count-based heuristics and linear n-gram models trained with or without negative examples."""
