"""Analytical operators: DataFrame-to-DataFrame functions over staged tables.

* ``finance``    daily sales, ad spend, profit and loss, trends
* ``sessions``   inactivity sessionization and per-session metrics
* ``marketing``  campaign attribution (three crediting rules) and performance
* ``customers``  acquisition channels, profiles, RFM segments, cohorts
* ``ranking``    exact global quantile tiles without a single-task window
* ``products``   product margins and stock forecasts
* ``quality``    data-quality checks, report and quarantine
* ``reports``    dashboard queries over the models
* ``approx``     sketch-based distinct counts and quantiles
"""
