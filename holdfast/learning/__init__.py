"""Distributed model fitting, feature selection and hyperparameter search."""
