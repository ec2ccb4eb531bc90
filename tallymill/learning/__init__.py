"""Tabular classifiers that fit many training sets and hyperparameter settings in shared passes over the data.

A *trial* is one training set, such as all folds but one. Any number of trials share a table, identified by its
``trial`` column. A *candidate* is a model and its hyperparameters. Every candidate is fitted to every trial.
"""
