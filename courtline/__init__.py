"""courtline: betting-market analytics on Spark.

Turns bookmaker price snapshots, score snapshots and wager/odds/game message
streams into deduplicated history tables and the marts built on them: best
price across books, game-state boards, rule-based value signals, closing-line
evaluation and wagering summaries.  Every operator is a pure function of
DataFrames; ``courtline.jobs`` wires them to a table directory.
"""

__version__ = "0.1.0"
