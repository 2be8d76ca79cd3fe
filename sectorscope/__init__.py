"""Sector screening on Spark: news momentum and company-registry structure per business sector.

The package is organised as

* ``sources``   -- declared schemas and readers for the landed tables, JSON payloads and reports;
* ``functions`` -- column expressions shared by many operators (text keys, dates, exact rounding);
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks of the news and registry jobs;
* ``plans``     -- named queries wiring tables to operators, one function ``(spark, root)`` each,
  plus the scheduled batch jobs that write their outputs;
* ``streaming`` -- Structured Streaming refresh of the news figures.
"""

DEFAULT_AS_OF = "2026-07-20"
"""Run date used when a caller gives none (the date of the shipped sample data)."""
