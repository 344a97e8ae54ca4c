"""gridmix: Spark jobs for generation mix analytics.

Measures tracked by category over time, with electricity generation by
source as the default domain: landing raw feeds, cleaning and classifying
them, and computing annual shares, renewable mix, growth, rankings,
seasonality and the dashboard's slice figures as DataFrame functions.
"""

__version__ = "0.1.0"
