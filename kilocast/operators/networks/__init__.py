"""Small neural networks for forecasting, with training and inference run as Spark jobs.

``model`` defines the architecture, and ``layers`` and ``descent`` hold the numerical code that runs on executors.
``shared`` trains one network on all series, ``per_series`` trains one per series, and ``scoring`` runs inference.
"""
