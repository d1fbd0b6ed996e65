"""Training, persistence, evaluation and explanation of regressors and classifiers."""
