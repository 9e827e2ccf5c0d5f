"""Per-series forecasting model: a piecewise-linear trend plus Fourier seasonalities.

Based on Taylor and Letham, *Forecasting at Scale*, The American Statistician 72(1), 2018. Spark builds and scales all
series, places their changepoints and evaluates the fitted models; only the solver runs in NumPy, inside Spark tasks.
"""
