"""breakwatch: break-rule compliance analytics over workforce time cards, on Spark.

Given a table of worked sessions (time cards) and a table of break rules, the
library works out every employee's breaks and cumulative hours per business
day, finds the breaks that came too late or were too short, and reports the
number of unsatisfied rules per employee and business day.  Around that core it
loads and cleans card, punch, text-import and correction feeds, keeps card
tables up to date (date-range replacement, seeding, identity assignment), and
generates reproducible synthetic card tables for load tests.

Everything is expressed with DataFrame / Spark SQL operations so that Catalyst
plans it and the work spreads over the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
