"""Training, scoring and explanation of next-day direction models, plus text classifiers."""
