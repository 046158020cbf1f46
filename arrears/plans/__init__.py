"""Jobs: read the tables from a data folder, run a report with its
parameters and return (and, where stated, store) the result.

Every job takes ``(spark, data_dir, **parameters)``; the defaults are the
standard parameters of the scheduled report runs (``arrears.plans.params``).
"""
