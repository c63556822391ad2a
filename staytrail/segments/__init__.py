"""Behavioural visitor segmentation: clustering, selecting the number of clusters, and profiling segments."""
