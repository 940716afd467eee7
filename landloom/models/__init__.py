"""Land-use classifiers built on Spark ML, with stacking ensembles and hyperparameter search."""
