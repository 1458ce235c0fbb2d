"""Tree model explainability without row sampling: permutation importance, Shapley values and noise stability."""
