"""MLlib risk models: prediction tasks, train/test splits, classifiers and evaluation."""
