"""matchform: match-result analytics on Spark.

Turns stored team histories, match rosters and fetched web pages into typed
tables, builds season-to-date, recent-form and opponent features from earlier
matches only, profiles and encodes them, and trains, evaluates and applies
outcome and goal models.  Every job is a DataFrame plan or a Spark ML stage.
"""

__version__ = "0.1.0"
