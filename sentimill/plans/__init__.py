"""Composed jobs: featurize a corpus, train and evaluate classifiers, and
the end-to-end run."""
