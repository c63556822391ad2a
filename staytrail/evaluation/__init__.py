"""Evaluation metrics for model scores.

Every function takes rows of ``model_name``, ``conversion`` (the true label, 0 or 1) and ``score`` (the predicted
probability of class 1), and evaluates all models in the input at once.
"""
