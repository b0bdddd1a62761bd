"""Distributed gradient-boosted trees for binary classification.

MLlib's ``GBTClassifier`` lacks L1/L2 regularization, a maximum leaf count, missing-value handling
and early-stopping patience, which are the hyperparameters tuned here. It also runs one job per tree
level for each model. This package uses histogram-based boosting instead (Friedman, 2001; Ke et al.,
2017): tasks compute partial gradient histograms, Spark aggregates them, and a single pass over the
data serves all folds and hyperparameter configurations.

* ``dataset``: features, binning and training data
* ``trees`` and ``growth``: fitted trees, split selection and leaf values
* ``blocks``, ``bundles`` and ``tally``: per-task statistics
* ``passes``: the Spark job that computes and aggregates those statistics
* ``training``: the training loop, with early stopping
* ``model``: scoring and persistence of fitted models
* ``validation``: per-fold models, cross-validated grid search and guided tuning
"""
