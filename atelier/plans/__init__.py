"""The salon's jobs, one module per business area.

Every function takes DataFrames (and plain parameters) and returns a lazy
DataFrame; nothing collects table rows. :mod:`atelier.plans.jobs` opens the
tables under a folder and runs each job with the settings of a daily run.
"""
