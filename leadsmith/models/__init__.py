"""Feature preparation, classifiers, model selection and explainability."""
