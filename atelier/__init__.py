"""Spark jobs for a chain of bridal dress-rental studios.

The package turns the salon's operational rules (alteration routing, appointment
calendars, pickup booking, catalog search, revenue and daily floor reports) into
set-based DataFrame, Spark SQL and Structured Streaming jobs.

Layout:
    sources    declared table schemas, loading, curated writes and snapshots
    functions  column expressions for the business rules, SQL registration
    operators  reusable distributed building blocks (sequencing, allocation,
               open-day calendar arithmetic, forward look-ups)
    plans      the jobs themselves, one module per business area
    streaming  the continuous versions of the intake, revenue and booking jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
