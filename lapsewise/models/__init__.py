"""The four churn classifiers. Each is trained on a ``TrainingSet`` and returned as a ``Classifier``."""
